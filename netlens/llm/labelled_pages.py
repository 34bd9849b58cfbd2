"""Labelled pages that the main-text model is trained on.

Made-up layouts as they are common on the web. `data-main` labels what is in an
element: 1 for the article, 0 for the rest; the nearest one counts. In each
copy of a layout, P stands for a paragraph of text, S for a short one, H for a
heading, L for links and W for a few words.
"""

from __future__ import annotations

import random
import re

LAYOUTS = [
    '<header><a href="/">W</a><nav><ul>L</ul></nav></header><main><article data-main="1"><h1>H</h1>P P S P<h2>H</h2>P P</article></main><aside><h3>W</h3><ul>L</ul></aside><footer>S<p>W</p></footer>',
    '<nav><ul>L</ul></nav><div class="ad">S</div><article data-main="1"><h1>H</h1>P S S P P</article><footer>&copy; W S</footer>',
    '<div id="top-menu">L</div><div id="content" data-main="1"><h1>H</h1>P P P S<ul><li>S</li><li>W</li></ul>P</div><div id="sidebar"><h4>W</h4>L P</div><div id="footer">S L</div>',
    '<div class="cookie-notice"><p>S</p><button>W</button></div><header class="site-header"><h1>W</h1></header><article data-main="1"><h1>H</h1>P P S P<div class="advert" data-main="0">P</div>P S</article><section id="comments"><h2>W</h2><div class="comment">P</div><div class="comment">S</div><div class="comment">P P</div></section><footer>P</footer>',
    '<div class="navbar">L</div><div class="post" data-main="1"><h2 class="title">H</h2><div class="entry-content">P P S P<blockquote>P</blockquote>P</div></div><div class="comments-area"><ol class="comment-list"><li>P</li><li>P S</li></ol><form class="comment-form"><label>W</label><p>S</p></form></div><div class="widget">L</div>',
    '<header role="banner">W L</header><div role="main" data-main="1"><h1>H</h1>S P P<table><tr><td>W</td><td>S</td></tr></table>P</div><div role="complementary">P L</div><div role="contentinfo">S</div>',
    '<div class="banner notice">S</div><nav class="breadcrumb">L</nav><main data-main="1"><h1>H</h1><p>S</p>P P<aside class="related" data-main="0"><h3>W</h3>L P</aside>P S P<form class="newsletter" data-main="0"><p>P</p><input><button>W</button></form>P</main><footer class="site-footer"><p>P</p>L</footer>',
    '<div class="header">W</div><div class="menu"><ul>L</ul></div><div class="article-body" data-main="1"><h1>H</h1>P P<figure><figcaption>S</figcaption></figure>P S<pre>S</pre></div><div class="share social">L</div><div class="promo sponsored">P</div><div class="replies"><p>P</p><p>S</p></div>',
    '<article data-main="1"><header data-main="0"><a href="/a">W</a>S</header><h1>H</h1>P S P P<footer data-main="0">S L</footer><section class="comments" data-main="0"><h3>W</h3>P S P</section></article><aside class="sidebar">P P L</aside>',
    '<div class="popup consent gdpr"><p>P</p><button>W</button></div><div class="alert">S</div><section class="story" data-main="1"><h1>H</h1>P P P</section><div class="ads">P S</div><div class="subscribe signup"><form><p>S</p><select><option>W</option><option>W</option></select></form></div><div class="copyright">S</div>',
    '<table><tr><td>L</td><td data-main="1"><h1>H</h1>P P S P P</td><td>L W</td></tr></table><p>W</p>',
    '<div>L</div><div data-main="1"><h1>H</h1>P P P S P</div><div>L W</div>',
    '<div class="disclaimer warning">P</div><article data-main="1">P S<div>P</div><div><p>S</p></div><ul><li>P</li><li>S</li></ul></article><div id="disqus_thread" class="discussion">P P S</div><div class="pagination">L</div>',
]
_WORDS = "ta ren solu mika orben del fansi kor ulme tris pona heldi vasto ek lirne gomba setu yar".split()


def labelled_pages(copies: int = 12) -> list[str]:
    """`copies` of each layout with different text; every third copy has only short paragraphs, and few of them."""
    own, brief = random.Random(7), False

    def some(low: int, high: int) -> str:
        text = " ".join(own.choice(_WORDS) for _ in range(own.randint(low, high)))
        return text.capitalize() + own.choice([".", ".", ".", "", "!", "%%% $$$"])

    def fill(found: re.Match) -> str:
        kind = found[0]
        if kind == "L":
            return "".join(f'<li><a href="/x">{some(1, 3)}</a></li>' for _ in range(own.randint(2, 7)))
        if brief and kind in "PS":
            return f"<p>{some(1, 9)}</p>" if own.random() < 0.4 else ""
        if kind == "P":
            return "".join(f"<p>{some(12, 90)} {some(3, 40)}</p>" for _ in range(own.randint(1, 3)))
        return {"S": f"<p>{some(1, 9)}</p>", "H": some(3, 12), "W": some(1, 4)}[kind]

    pages = []
    for layout in LAYOUTS:
        for i in range(copies):
            brief = i % 3 == 2
            pages.append(re.sub(r"(?<![\w\"/-])[PSHLW](?![\w\"-])", fill, layout))
    return pages
