from docketlake.llm.line_dedup import drop_boilerplate


def _plain(rows, ratio, least):
    out = []
    for host, text in rows:
        same = {t for h, t in rows if h == host}
        if text is None:
            out.append((host, None, 0))
            continue

        def common(line):
            n = sum(line.strip() in {x.strip() for x in (t or "").split("\n")} for t in same)
            return line.strip() != "" and n >= least and n > ratio * len(same)

        kept = [x for x in text.split("\n") if not common(x)]
        out.append((host, "\n".join(kept), text.count("\n") + 1 - len(kept)))
    return sorted(out, key=repr)


def test_lines_common_on_a_host_go_and_all_rows_stay(spark):
    rows = [("a", f"Menu\nstory {i}\n\n  Imprint") for i in range(12)]
    rows += [("a", "Menu"), ("a", None), ("a", ""), ("b", "Menu\nonly here"), ("b", "Imprint"), (None, "Menu")]
    rows += [("c", "copied text\nsecond line")] * 30 + [("c", f"own {i}") for i in range(5)]
    df = spark.createDataFrame(rows, "host string, body string").selectExpr("*", "7 AS lines_dropped", "host AS _n")
    got = drop_boilerplate(spark, df, "host", "body", ratio=0.3, least_pages=3)
    assert got.columns == ["host", "body", "_n", "lines_dropped"]
    assert sorted(((r.host, r.body, r.lines_dropped) for r in got.collect()), key=repr) == _plain(rows, 0.3, 3)
    assert drop_boilerplate(spark, df.limit(0), "host", "body").count() == 0


def test_a_small_host_loses_its_menu(spark):
    rows = [("s", f"Menu\nstory {i}\nImprint") for i in range(4)] + [("t", "Menu\nonly page")]
    got = drop_boilerplate(spark, spark.createDataFrame(rows, "host string, body string"), "host", "body").collect()
    assert sorted((r.host, r.body, r.lines_dropped) for r in got) == _plain(rows, 0.08, 2)
    assert sum(r.lines_dropped for r in got) == 8
