from creatorlens.llm.html_text import extract_text, visible_text

PAGE = """<!DOCTYPE html><html><head><title>x</title><style>p{}</style><body><h1>Hi  there</h1>
<p>one <b>two</b><p>three<br>four<ul><li>a<li>b<ol><li>c</ol></ul>
<table><tr><th>Name<th>Age<tr><td>Al<td>3<tr><td>Barbara<td>44</table>
<div hidden>no</div><span style="display: none">no</span><script>if (a < b) "</p>"</script>5 < 6 &amp; ok<pre> x
  y</pre></p></body>"""
SHOWN = """Hi there

one two

three
four

- a
- b
  1. c

Name     Age
Al       3
Barbara  44

5 < 6 & ok

 x
  y"""


def test_layout_of_a_page():
    assert visible_text(PAGE) == SHOWN


def test_broken_markup_ends():
    assert visible_text("<p>a<!-- never closed") == "a"
    assert visible_text("</p></td>a</b>") == "a"
    assert visible_text("<td>a<td>b") == "ab"
    assert visible_text("<div><tr><td>hello </td><td>you</td></tr></div>") == "hello you"
    assert visible_text("<table><tr><td>a</table></table><tr><td>b<tr><td>c") == "a\n\nbc"
    assert visible_text("<tr><table><caption><td>a</table>") == "a"
    assert visible_text("<div>" * 50_000 + "deep") == "deep"
    assert visible_text("a <") == "a <"
    assert visible_text("<a href='x>never closed") == "never closed"


def test_formulas_and_labels_of_diagrams_are_shown():
    formula = "<math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math>"
    assert visible_text(f"<p>so {formula} holds") == "so x=2 holds"
    diagram = "<svg><title>no</title><desc>no</desc><defs/><path d='M0'/><text>Start</text><text>End</text><defs><text>no</text></defs></svg>"
    assert visible_text(f"a{diagram}b") == "a\nStart\nEnd\nb"
    assert visible_text("<desc>only hidden in diagrams</desc>") == "only hidden in diagrams"


def test_null_empty_and_very_long_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>word " * 50_000)], "page_id long, html string")
    found = {r.page_id: r.text for r in pages.select("page_id", extract_text(pages["html"]).alias("text")).collect()}
    assert found[1] is None and found[2] == "" and found[3].count("word") == 50_000
