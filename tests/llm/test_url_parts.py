"""Mined url rules read the whole url; the urls are made up for the test."""

from starloom.llm import url_filter


def test_a_late_part_of_the_path_decides(spark):
    urls = [f"https://a.test/x/y/{kind}/{k}" for kind in ("offers", "essays") for k in range(20)]
    urls += ["https://b.test/u/v/w/offers/1", "https://b.test/u/v/w/essays/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judge(pages, {"a.test/x/y/offers/": "block", "a.test/x/y/essays/": "allow"})
    found = {r.url: r.verdict for r in judged.collect()}
    assert (found[urls[-2]], found[urls[-1]]) == ("block", "allow")
