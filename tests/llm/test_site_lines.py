from pyspark.sql import functions as F

from plotwise.llm import site_lines


def page(i, host, *lines):
    return (i, f"https://{host}/p/{i}?q=1", "<html><head><title>t</title></head><body><script>x()</script>" + "".join(f"<p>{x}</p>" for x in lines) + "</body></html>", "x", "y")


def test_a_line_goes_where_its_own_site_repeats_it(spark):
    menu, notice = "Home &amp; more", "All <b>rights</b> reserved"
    rows = [page(i, "a.example", menu, f"text {i}", notice if i % 2 else "none") for i in range(40)]
    rows += [page(100 + i, "WWW.b.example:80", f"other {i}", *[menu] * (i == 0)) for i in range(30)]
    rows += [(200, None, "<p>Home &amp; more</p>", None, None), (201, "no url", None, None, None), (202, "https://a.example", "", "", ""), rows[0]]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, lines string")
    found = {r.page: r for r in site_lines.drop_boilerplate(pages).collect()}
    assert found[3].text == "text 3" and found[3].n_dropped == 2
    assert found[2].text == "text 2" and found[2].n_lines == 3
    assert found[100].text == "other 0\nHome & more" and found[100].host == "b.example"
    assert found[200].text == "Home & more" and found[201].text == found[202].text == ""
    assert site_lines.drop_boilerplate(pages).count() == len(rows)
    assert site_lines.drop_boilerplate(pages.limit(0)).count() == 0


def test_small_sites_are_cleaned_too(spark):
    rows = [page(10 * h + i, f"h{h}.example", "Menu", f"text {i}", "twice" if i < 2 else f"once {i}") for h in range(2, 6) for i in range(h)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, lines string")
    found = site_lines.drop_boilerplate(pages).collect()
    assert all("Menu" not in r.text and f"text {r.page % 10}" in r.text for r in found)
    assert {r.page for r in found if "twice" in r.text} == {30, 31, 40, 41, 50, 51}


def test_lines_of_stored_pages(spark, tables_small):
    pages = spark.read.parquet(f"{tables_small}/pages.parquet").select(F.explode(site_lines.lines_of_html(F.col("html"))).alias("line"))
    assert pages.where("line = '' or line rlike '</?[a-z]+>|track[(]' or line != trim(line)").count() == 0
