"""Odd pages, and article text that looks like a template or a menu."""

from campflow.llm import web_text


def test_headings_that_articles_share_stay(spark):
    # Made up for the test: recipes of one host, with headings and a notice in every article.
    page = ("<body><article><p>Terms apply</p><h1>Dish {0}</h1><h2 id='related-work'>Ingredients</h2><p>{1}</p>"
            "<h2 id='search' class='share'>Method</h2><p>{2} <span class='menu'>well</span></p></article></body>")
    made_up = [(i, f"http://h/{i}", page.format(i, f"flour {i} " * 9, f"bake {i} " * 9)) for i in range(6)]
    found = {r.page_id: r.text for r in web_text.extract_main_text(
        spark.createDataFrame(made_up, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Dish {i}\nIngredients\n{(f'flour {i} ' * 9).strip()}\nMethod\n{f'bake {i} ' * 9}well" for i in range(6)}


def test_deep_and_odd_pages(spark):
    deep = "<div>" * 5000 + "<p>deep text</p>" + "</div>" * 5000
    pages = [deep, "<p>a<![foo[ x ]]> b", "<p>a<![CDATA[x]]>b", "<!doctype x [<p>", "<![", "&#xD800;&#0;<p>c"]
    found = {r.page_id: r.text for r in web_text.extract_main_text(
        spark.createDataFrame([(i, "http://h/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")).collect()}
    assert len(found) == len(pages) and found[0] == "deep text" and found[1] == "a b" and found[2] == "ab"
