-- First date each county reported a confirmed case, with that row's state.
SELECT UID, arg_min(Province_State, Date) AS Province_State, MIN(Date) AS first_case_date
FROM county_daily WHERE Confirmed > 0 GROUP BY 1
