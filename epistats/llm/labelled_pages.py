"""Labelled web pages, from which the default model of pages learns what belongs to an article.

The parts below are written by hand: what surrounds articles on news sites, blogs,
shops and forums, and how articles themselves are marked up. Every page puts
some of them together, in the order in which sites do; its label is the
text of the article's blocks. In all parts, each * stands for some words and each $ for a
sentence or more.
"""

from __future__ import annotations

import random
import re

_BEFORE = """
<header class="site-header"><div class="logo"><a href="/">*</a></div><p class="tagline">*</p></header>
<header id="masthead" role="banner"><h1 class="site-title"><a href="/">*</a></h1><h2 class="site-description">*</h2></header>
<div id="header"><div class="brand">*</div><div class="slogan">$</div></div>
<header><h1>*</h1><p>$</p></header>
<header><a href="/">*</a></header>
<header>*</header>
<div class="top-bar"><span>*</span> <a href="/">*</a></div>
<nav><ul><li><a href="/">*</a></li><li><a href="/">*</a></li><li><a href="/">*</a></li><li><a href="/">*</a></li></ul></nav>
<nav class="main-menu" role="navigation"><a href="/">*</a> | <a href="/">*</a> | <a href="/">*</a></nav>
<div class="menu" id="menu"><ul><li>*</li><li>*</li><li>*</li></ul></div>
<div id="navigation" class="navbar"><ul><li><a href="/">*</a><ul><li><a href="/">*</a></li></ul></li></ul></div>
<ol class="breadcrumb breadcrumbs"><li><a href="/">*</a></li><li>*</li></ol>
<div class="skip-link"><a href="#content">*</a></div>
<div class="cookie-notice" role="alert"><p>$</p><button>*</button></div>
<div id="cookie-banner" class="consent gdpr"><p>$</p><a href="/">*</a></div>
<div class="notice"><p>$</p></div>
<div class="notification alert warning">$</div>
<div class="popup modal overlay"><h2>*</h2><p>$</p><form><input name="mail"><button>*</button></form></div>
<dialog open><p>$</p></dialog>
<div class="ad">$</div>
<div class="ads advert"><p>$</p></div>
<div class="advertisement banner" id="ad-top"><a href="/">$</a></div>
<div class="sponsored sponsor"><h3>*</h3><p>$</p></div>
<form class="search" action="/"><label>*</label><input name="q"><button>*</button></form>
<form id="search-form" role="search"><select><option>*</option><option>*</option></select></form>
""".strip().split("\n")

_AFTER = """
<aside class="sidebar"><h3>*</h3><ul><li><a href="/">*</a></li><li><a href="/">*</a></li></ul></aside>
<aside><h2>*</h2><p>$</p></aside>
<aside>$</aside>
<div id="sidebar" class="widget-area column"><div class="widget"><h4>*</h4><p>$</p></div><div class="widget"><ul><li>*</li></ul></div></div>
<section class="related"><h2>*</h2><ul><li><a href="/">$</a></li><li><a href="/">$</a></li></ul></section>
<div class="related-posts recommended more-stories"><h3>*</h3><div><a href="/">*</a><p>$</p></div></div>
<div class="promo promotion"><h3>*</h3><p>$</p></div>
<div class="ad-slot">$</div>
<div class="ad">$</div>
<ins class="adsbygoogle"></ins><div class="banner sponsored">$</div>
<section class="comments" id="comments"><h2>*</h2><div class="comment"><p class="author">*</p><p>$</p></div><div class="comment"><p>$</p></div></section>
<section id="comments"><h3>*</h3><ol class="comment-list"><li class="comment"><p>$</p><a href="/">*</a></li><li class="comment reply"><p>$</p></li></ol></section>
<div class="comments"><p>$</p><p>$</p></div>
<div class="user-comments discussion responses"><article class="comment"><header>*</header><p>$</p></article><article class="comment"><p>$</p></article></div>
<div id="disqus_thread"><ul class="replies"><li><b>*</b> $</li><li><b>*</b> $</li></ul></div>
<form class="comment-form" id="respond"><label>*</label><textarea>*</textarea><button>*</button></form>
<form action="/"><p>$</p><label>*</label><input name="mail"><button>*</button></form>
<form><fieldset><legend>*</legend><label>*</label><select><option>*</option></select></fieldset></form>
<div class="newsletter subscribe signup"><h3>*</h3><p>$</p><form><input name="mail"><button>*</button></form></div>
<div class="share social sharing"><a href="/">*</a> <a href="/">*</a></div>
<div class="tags meta"><a href="/">*</a>, <a href="/">*</a></div>
<div class="pagination pager"><a href="/">*</a> <a href="/">*</a></div>
""".strip().split("\n")

_ENDINGS = """
<footer><p>&copy; *</p></footer>
<footer>&copy; * &middot; $</footer>
<footer class="site-footer" role="contentinfo"><ul><li><a href="/">*</a></li><li><a href="/">*</a></li></ul><p>$</p></footer>
<div id="footer" class="footer bottom"><p class="copyright">&copy; *</p><div class="legal disclaimer"><p>$</p></div></div>
""".strip().split("\n")

# Where the article stands; {} holds its blocks.
_PLACES = """
<article>{}</article>
<article>{}</article>
<article>{}</article>
<main><article>{}</article></main>
<main>{}</main>
<main id="main" role="main">{}</main>
<article class="post entry"><div class="entry-content post-content">{}</div></article>
<div id="content" class="content">{}</div>
<div class="article article-body" id="article">{}</div>
<div class="story story-body text">{}</div>
<div class="main-content body-text"><section>{}</section></div>
<section class="post"><div class="post-body">{}</div></section>
<div class="page"><div class="container">{}</div></div>
<table><tr><td>{}</td></tr></table>
<div>{}</div>
""".strip().split("\n")

_TITLES = ["<h1>*</h1>", "<h1>$</h1>", '<h1 class="title headline">*</h1>', "<h2>*</h2>", ""]

_BLOCKS = """
<p>$</p>
<p>$</p>
<p>$</p>
<p>$</p>
<p>$ <a href="/">*</a> $</p>
<p><b>*</b> $</p>
<p>*</p>
<p><b>$<br><p>$</p>
<div>$</div>
<div><p>$</p><p>$</p></div>
<section><h2>*</h2><p>$</p><p>$</p></section>
<h2>*</h2>
<h3>*</h3>
<ul><li>*</li><li>$</li><li><a href="/">*</a></li></ul>
<ol><li>$</li><li>$</li></ol>
<blockquote><p>$</p></blockquote>
<blockquote>$</blockquote>
<pre>$</pre>
<dl><dt>*</dt><dd>$</dd></dl>
<figure><img src="/"><figcaption>$</figcaption></figure>
<table><thead><tr><th>*</th><th>*</th></tr></thead><tbody><tr><td>*</td><td>*</td></tr></tbody></table>
""".strip().split("\n")

_LETTERS = "etaoinshrdlucmfwyp"


def _words(rng: random.Random, most: int) -> str:
    return " ".join("".join(rng.choices(_LETTERS, k=rng.randint(2, 9))) for _ in range(rng.randint(1, most))).capitalize()


def _filled(rng: random.Random, part: str) -> str:
    def some(slot: re.Match) -> str:
        if slot[0] == "*":
            return _words(rng, 5)
        return " ".join(_words(rng, 20) + rng.choice("....!?") for _ in range(rng.choice((1, 1, 2, 4, 9))))

    return re.sub(r"[*$]", some, part)


def labelled_pages(n: int = 1000, seed: int = 0) -> list[tuple[str, str]]:
    """``n`` pages as (html, html of the article in it); the same seed gives the same ones."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        place = rng.choice(_PLACES)
        title = "<header><h1>*</h1></header>" if "<article" in place and rng.random() < 0.2 else rng.choice(_TITLES)
        article = _filled(rng, title + "".join(rng.choices(_BLOCKS, k=rng.choice((1, 2, 4, 8, 16)))))
        if rng.random() < 0.2:  # nothing but the article
            pages.append((rng.choice((place, "{}")).replace("{}", article), article))
            continue
        before, after = (rng.sample(parts, rng.randint(0, 5)) for parts in (_BEFORE, _AFTER))
        inside = rng.sample(_AFTER, rng.choice((0, 0, 1, 2)))
        page = [_filled(rng, "<html><head><title>*</title></head><body>" + "".join(before)), place.replace("{}", article + _filled(rng, "".join(inside))), _filled(rng, "".join(after) + rng.choice([*_ENDINGS, ""]))]
        html = "".join(page) + "</body></html>"
        pages.append((re.sub("</?(html|body)>", "", html) if rng.random() < 0.1 else html, article))
    return pages
