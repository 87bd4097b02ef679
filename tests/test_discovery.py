"""Listing-page discovery on a small invented page."""

from datetime import datetime
from gridsettle.plans import discovery as plans

PAGE = (
    "<html><script>var x='<a href=\"fake.zip\">no</a>';</script>"
    "<!-- <a href='/old/A.zip'>old</a> -->"
    "<table><tr><th>Duration</th><th>DSM</th><th>SRAS</th><th>Data File</th></tr>"
    "<tr><td> 1-Jul to 7-Jul </td><td>x</td><td>y</td><td><a class=d HREF='../files/B_DSM.zip?v=2'> <b>Get</b> </a></td></tr>"
    "<tr><td>no link</td><td></td><td></td><td>-</td></tr></table>"
    "<a href=\"mailto:x@y.example\">mail</a><a name=top>top</a>"
    "<select name=\"wk\"><option value=\"\">pick</option><option value=\" 010724-070724(WK-14) \">w</option></select>"
    "</html>"
)


def pages(spark):
    return spark.createDataFrame([(1, "https://a.westgrid.example/list?p=1", "text/html", PAGE),
                                  (2, "https://a.westgrid.example/j", "application/json", '{"html": "<a href=/c.csv>c</a>"}'),
                                  (3, "https://a.westgrid.example/k", "application/json", '{"html": 5}'),
                                  (4, "https://a.westgrid.example/m", "application/json", "{broken")],
                                 "page_id long, url string, content_type string, body string")


def test_download_queue_lists_what_is_nowhere_held(spark, scratch_dir):
    def day(n):
        return datetime(2025, 3, n)

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")

    week = "030325-090325(WK-49)"
    south = "<script>var x='<a href=\"fake.zip\">no</a>';</script><!-- <a href='/old.zip'>old</a> --><a href='/a/New.zip?v=1'>x</a><a href=/have.zip>y</a><a href=seen.zip>z</a>"
    north = f"<a href='/comm/{week}/Supporting_files.xls'>a</a><a href='/comm/{week}/Supporting_files_r1.xls'>b</a><!-- <a href=/never.csv>closed by the page's end"
    table("listing_pages", [(1, "https://x.southgrid.example/l", day(1), "text/html", south),
                            (2, "https://x.southgrid.example/m", day(2), "text/html", "<a href='/b/NEW.zip'>x</a><a href='/c/new.zip'>x</a>"),
                            (3, "https://x.northgrid.example/l", day(3), "text/html", north)],
          "page_id long, url string, fetched_at timestamp_ntz, content_type string, body string")
    table("landed_files", [("raw/SRPC/2025/03/u/HAVE.ZIP", "HAVE.ZIP")], "path string, filename string")
    table("sheet_grid", [("NRLDC", f"{week}/supporting_files.xls")] * 2, "region string, workbook string")
    table("file_ledger", [("SRPC", "seen.zip"), ("WRPC", "new.zip")], "region string, filename string")
    url = "https://x.southgrid.example/b/NEW.zip"
    table("url_probes", [(1, url, 200, "", 1, "", day(1)), (2, url, 404, "", 1, "", day(2))],
          "probe_id long, url string, status int, content_type string, size long, last_modified string, probed_at timestamp_ntz")
    assert sorted(tuple(r) for r in plans.download_queue(spark, scratch_dir).collect()) == [
        ("NRLDC", f"{week}/Supporting_files_r1.xls", f"https://x.northgrid.example/comm/{week}/Supporting_files_r1.xls", day(3), day(3), 1, None),
        ("SRPC", "NEW.zip", url, day(1), day(2), 2, 404)]
