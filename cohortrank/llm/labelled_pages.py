"""Small pages, made up for training, with labels for the text that belongs to the article.

``main="1"`` marks an element and all below it as main text, ``main="0"`` as anything else; the
outermost elements count as anything else. ``~`` stands for a few words, ``¶`` for a paragraph.
"""

import re

PAGES = [
    """<body><nav><ul><li><a>~</a></li><li><a>~</a></li><li><a>~</a></li><li><a>~</a></li></ul></nav><div class="ad">¶ </div>
    <article main="1"><h1>~</h1><p>¶</p><p>¶</p><p>¶</p><p>¶</p></article><footer>~ &copy; ¶</footer></body>""",
    """<body><header><div class="logo">~</div><div class="menu"><a>~</a><a>~</a><a>~</a></div></header>
    <div class="cookie notice banner"><p>¶</p><button>~</button></div>
    <main><article main="1"><header><h1>~</h1><p>~</p></header><p>¶</p><h2>~</h2><p>¶</p><ul><li>¶</li><li>~</li></ul><p>¶</p></article>
    <aside class="sidebar"><h3>~</h3><p>¶</p><ul><li><a>~</a></li><li><a>~</a></li></ul></aside></main>
    <section id="comments" class="comments"><h3>~</h3><div class="comment"><p>¶</p></div><div class="comment"><p>¶</p></div><div class="comment"><p>¶</p></div></section>
    <footer class="footer"><p>¶</p><p>~</p></footer></body>""",
    """<body><div id="header" class="header"><h1><a>~</a></h1><p class="tagline">~</p></div><div id="nav" class="navigation"><ul><li><a>~</a></li><li><a>~</a></li></ul></div>
    <div id="wrapper"><div id="content" class="content post" main="1"><h1>~</h1><p>¶</p><p>¶</p><blockquote>¶</blockquote><p>¶</p>
    <div class="ad advert sponsored" main="0"><p>¶</p></div><p>¶</p></div>
    <div id="sidebar" class="widget"><h4>~</h4><p>¶</p><p>~</p></div></div><div id="footer" class="copyright">¶</div></body>""",
    """<body><div class="breadcrumb breadcrumbs"><a>~</a><a>~</a></div><div class="alert notice"><p>¶</p></div>
    <div class="entry story article" main="1"><h1>~</h1><p>¶</p><p>¶</p><table><tr><td>~</td><td>~</td></tr><tr><td>~</td><td>~</td></tr></table><p>¶</p></div>
    <form class="newsletter subscribe signup"><label>~</label><p>¶</p><button>~</button></form>
    <div class="related recommended"><h3>~</h3><ul><li><a>~</a></li><li><a>~</a></li><li><a>~</a></li></ul></div>
    <div class="share social"><a>~</a><a>~</a></div><footer><p>¶</p></footer></body>""",
    """<body><div class="topbar menu"><ul><li><a>~</a></li><li><a>~</a></li></ul></div><h1 main="1">~</h1><p main="1">¶</p><p main="1">¶</p><p main="1">¶</p>
    <div class="promo promotion ads"><p>¶</p></div><form class="search login"><label>~</label><select><option>~</option></select></form>
    <ol class="comments commentlist replies"><li class="comment reply"><p>¶</p><p>¶</p></li><li class="comment"><p>¶</p></li></ol><footer>~</footer></body>""",
    """<body><header><nav><a>~</a><a>~</a><a>~</a></nav><p>~</p></header><div class="banner ad"><p>¶</p></div>
    <main main="1"><h1>~</h1><section><h2>~</h2><p>¶</p><p>¶</p></section><section><h2>~</h2><p>¶</p><pre>¶</pre></section><figure><figcaption>~</figcaption></figure></main>
    <aside><p>¶</p><p>¶</p></aside><aside class="popup modal consent gdpr"><p>¶</p></aside><footer><ul><li><a>~</a></li><li><a>~</a></li></ul><p>¶</p></footer></body>""",
    """<body><nav class="menu"><ul><li><a>~</a></li><li><a>~</a></li><li><a>~</a></li></ul></nav>
    <article main="1"><h1>~</h1><p>~</p></article><div class="disqus feedback discussion"><p>¶</p><p>¶</p></div><footer>¶</footer></body>""",
    """<body><article main="1"><p>¶</p><p>¶</p><aside main="0"><p>¶</p></aside><p>¶</p><nav main="0"><a>~</a><a>~</a></nav><div main="0" class="comments"><p>¶</p><p>¶</p></div><form main="0"><p>~</p></form><footer main="0"><p>~</p></footer></article></body>""",
]

#: Ways to set an article, each with an element for its text that belongs to it and one that doesn't.
_ARTICLES = [
    ["<h1 {}>~</h1>", "<p {}>¶</p>", "<p {}>¶</p>"],
    ["<h1 {}>~</h1>", "<p {}>¶</p>", "<p {}>~</p>", "<h2 {}>~</h2>", "<p {}>¶</p>", "<ul {}><li>~</li><li>¶</li></ul>", "<p {}>¶</p>"],
    ["<div {}>¶</div>", "<div {}>¶</div>", "<div {}>~</div>"],
    ["<div {}>~</div>", "<div {}><p>¶</p><p>¶</p></div>", "<blockquote {}>¶</blockquote>", "<div {}>¶</div>"],
    ["<p {}>¶</p>"],
    ["<h2 {}>~</h2>", "<p {}>¶</p>", "<pre {}>¶</pre>", "<p {}>~</p>"],
]
#: What stands around the article. ``{}`` alone is an article that lies in the body itself.
_HOLDERS = [
    "{}", '<div main="1">{}</div>', '<div><div main="1">{}</div></div>', '<article main="1">{}</article>', '<main main="1">{}</main>', '<section main="1">{}</section>',
    '<div class="content" main="1">{}</div>', '<div id="page" class="wrap" main="1">{}</div>', '<div class="inner block"><div class="column" main="1">{}</div></div>',
    '<table><tr><td main="1">{}</td></tr></table>',
]
#: Blocks that don't belong to an article, before it, inside it and after it.
_AROUND = [
    ("", "", ""),
    ("<nav><a>~</a><a>~</a></nav>", "", "<footer>~</footer>"),
    ('<div class="menu"><a>~</a><a>~</a><a>~</a></div>', '<div class="notice"><p>¶</p></div>', '<div class="footer"><p>¶</p></div>'),
    ("<header><p>~</p></header>", '<div class="ad">¶</div>', '<div class="sidebar"><h3>~</h3><p>¶</p></div><footer><p>¶</p></footer>'),
    ('<div id="cookie" class="notice">¶</div>', '<p class="notice">~</p>', '<div class="comments"><p>¶</p><p>¶</p></div>'),
    ("<ul><li><a>~</a></li><li><a>~</a></li></ul>", "<aside><p>¶</p></aside>", "<form><label>~</label><p>~</p></form>"),
]


def layouts() -> list[str]:
    """Every way to set an article, in every holder, among every set of other blocks."""
    pages = []
    other = re.compile(r"^<\w+")
    for blocks in _ARTICLES:
        own = [b.format('main="1"') for b in blocks]
        for holder in _HOLDERS:
            for before, inside, after in _AROUND:
                pages.append(f"<body>{before}{holder.format(''.join([*own[:-1], other.sub(r'\g<0> main="0"', inside), own[-1]]))}{after}</body>")
    return pages


SHORT = "Notes from the valley"
LONG = (
    "The river had been low since spring, and the mill stood still for most of the week. "
    "When the rain came back in autumn, people from three villages met to repair the weir. "
)
