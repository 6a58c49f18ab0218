"""Main texts of made-up pages."""

import random

from panel_analytics.llm.main_text import _Page, extract_main_text
from tests.llm.odd_texts import sentence

SCHEMA = "page_id long, url string, html string, host string, text string, role int"


def texts(spark, pages):
    rows = [(i, url, html, "a", "b", 1) for i, (url, html) in enumerate(pages)]
    found = sorted(extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.page_id)
    assert all(r.n_chars == len(r.text) for r in found)
    return [r.text for r in found]


def blocks(html):
    return [text for _, text in _Page(html).blocks]


def test_blocks_of_a_page():
    assert blocks("<h1>A &amp; B&nbsp;</h1><p>one <b>two\n</b>th<i>ree</i><br>four<p>five</div>six") == [
        "A & B", "one two three four", "five", "six"]
    assert blocks("a<script>if (a < b) x = '<p>no</p>'</script>b<style>p{}</style> c<!-- <p>no --> d") == ["ab c d"]
    assert blocks("<ul><li>one<li>two<ul><li>three</ul></ul><table><tr><td>x<td>y<tr><td>z</table>") == [
        "one", "two", "three", "x", "y", "z"]
    assert blocks('<p title="a > b">text 1 < 2</p><a href="cut off') == ["text 1 < 2"]
    assert blocks("<title>no</title><p>&#233;&lt;b&gt; &unknown; &am") == ["é<b> &unknown; &am"]
    assert blocks("<script>never closed <p>x") == [] and blocks("") == []


def test_side_matter_of_a_single_page(spark):
    page = """<!DOCTYPE html><html><head><title>T</title></head><body class="menu-open"><nav><a>Home</a></nav>
        <div class="cookie-notice">We use cookies</div><article><header><h1>Title</h1></header><p>Text</p></article>
        <div id="comments"><article><p>First!</p></article></div><form>Mail <input><button>Go</button></form>
        <aside>More</aside><footer>Imprint</footer></body></html>"""
    assert texts(spark, [("http://a.example/", page), (None, "plain"), (None, None), ("x", "")]) == [
        "Title\n\nText", "plain", "", ""]


def test_repeated_branches_go_and_articles_stay(spark):
    """Nothing but repetition tells the site's boxes from its texts; some texts stand on several pages."""
    rng, pages, want = random.Random(1), [], []
    for i in range(200):
        own = [sentence(1000 + i - i % 7 // 6, 12), sentence(5000 + i, 30)]
        box = f"<div class=x{i}><p>{sentence(rng.randrange(4), 5)}</p></div>"
        pages.append((f"https://s.example/{i}", f"<div><div class=top>Site</div>{box}<div class=t><p>{own[0]}<p>{own[1]}</div></div>"))
        want.append("\n\n".join(own))
    few = [("https://new.example/1", pages[0][1].replace("Site", "Other"))]  # a new site with a known template
    assert texts(spark, pages + few) == want + want[:1]


def test_no_pages(spark):
    found = extract_main_text(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["page_id", "url", "text", "n_chars"] and found.count() == 0
