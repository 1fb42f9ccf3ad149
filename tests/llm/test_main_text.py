from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.llm.main_text import main_text, page_text

# Invented pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
%s
<aside>More to read</aside><form><label>Mail</label><input></form><footer>&copy; Us</footer></body></html>"""
STORY = "<h2>A &amp; B</h2><p>First <b>bold</b>&nbsp;words<br>go on.<p>Short.</p><div class='ad'>Buy</div><ul><li>one<li>two</ul>"
TEXT = "A & B First bold words go on. Short. one two"


def test_articles():
    assert main_text(PAGE % f"<article>{STORY}<section class='comments'><p>Nice one, I liked it a lot</p></section></article>") == TEXT
    assert main_text(PAGE % f"<main>{STORY}</main>") == TEXT
    assert main_text(PAGE % f"<div id='content'>{STORY}</div>") == TEXT


def test_head_without_end_tag():
    html = PAGE % f"<article>{STORY}</article>"
    assert main_text(html.replace("</head>", "")) == TEXT
    assert main_text("<html><head><title>T</title><meta charset=utf-8><p>One <b>two</b></p>") == "One two"
    assert main_text("<head><title>T</title>\n<link rel=icon>Plain words<br>go on") == "Plain words go on"


def test_ids_made_from_headings():
    parts = '<h2 id="related-work">Related work</h2><p>Some words</p><section id="sharing-data"><h3>Sharing data</h3><p>More words</p></section>'
    parts += '<div class="section" id="social-costs"><p>Last words</p></div>'
    text = "Related work Some words Sharing data More words Last words"
    assert main_text(PAGE % f"<article>{parts}<div id='comments'><p>Nice one</p></div></article>") == text
    assert main_text(PAGE % f"<article>{parts}<section class='related'><p>Other page</p></section></article>") == text


def test_all_parts_of_an_article_are_kept():
    long = "<p>" + "Many words of the story. " * 20 + "</p>"
    story = " ".join(("Many words of the story. " * 20).split())
    lead = "A lead of one sentence that stands above the content and belongs to it as well."
    assert main_text(PAGE % f"<div><p>{lead * 3}</p><div class='content'>{long * 4}</div></div>") == " ".join([lead * 3] + [story] * 4)
    assert main_text(PAGE % f"<article>{long}</article><article><p>Second part.</p></article>") == f"{story} Second part."


def test_comments_teasers_and_link_lists_go():
    comment = "<article class='comment'><p>Nice one, I liked it a lot</p></article>"
    assert main_text(PAGE % f"<article>{STORY}{comment}</article>") == TEXT
    assert main_text(PAGE % f"<article>{STORY}</article>{comment}<article class='user-comment'>Me too</article>") == TEXT
    assert main_text(PAGE % f"<article class='post comments-open'>{STORY}</article>") == TEXT
    teaser = "<article><h3><a href='/b'>Another page</a></h3><p>Read on there</p></article>"
    assert main_text(PAGE % f"<article>{STORY}</article>{teaser}{teaser}") == TEXT
    assert main_text(PAGE % f"<article><h1><a href='/a'>Own title</a></h1>{STORY}</article>") == f"Own title {TEXT}"
    links = "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(4))
    assert main_text(PAGE % f"<main><ul>{links}</ul>{STORY}</main>") == TEXT
    cited = "".join(f"<li>Someone wrote about this at length in <a href='/{i}'>paper {i}</a></li>" for i in range(4))
    assert "paper 3" in main_text(PAGE % f"<article>{STORY}<ol>{cited}</ol></article>")


def test_whole_long_article_is_kept():
    parts = [f"Part {i} " + "word " * (i % 7) for i in range(3000)]
    html = PAGE % ("<article>" + "".join(f"<p>{p}</p>" for p in parts) + "</article>")
    assert main_text(html) == " ".join(" ".join(parts).split())


def test_odd_pages(spark):
    pages = [None, "", "   ", "plain text", "<p>open <b>tags", "<nav>menu only</nav>", "&lt;p&gt; &#233;", "<<>> a < b", "</div></p>x"]
    table = spark.createDataFrame([(p,) for p in pages], "html string")
    found = [r[0] for r in table.select(page_text(F.col("html"))).collect()]
    assert found == ["", "", "", "plain text", "open tags", "", "<p> é", main_text(pages[7]), "x"]
    assert table.where("false").select(page_text(F.col("html"))).count() == 0
