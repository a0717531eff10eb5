"""Straightforward single-process Python statements of the feed rules, used as test oracles.

They read the same Parquet tables with pyarrow and walk the records with the
json module, one at a time.  Slow and simple on purpose.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

INT_PART = re.compile(r"^\s*[+-]?[0-9]+\s*$")
CASE_FILE = re.compile(r"^(json|vol[^/]*/json)/[^/]*\.json$")


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def loads(text):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, str)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def given(rec: dict, key: str):
    if key not in rec:
        return ""
    return as_text(rec[key])


def year_month(d, unparsed):
    if d is None or d.strip() == "":
        return unparsed, unparsed
    parts = d.strip().split("-")
    y = int(parts[0]) if INT_PART.match(parts[0]) else None
    if len(parts) == 1:
        m = 1
    else:
        m = int(parts[1]) if INT_PART.match(parts[1]) else None
    if y is None or m is None or not (-(2**31) <= y < 2**31) or not (-(2**31) <= m < 2**31):
        return unparsed, unparsed
    return y, m


def date10(rec, key):
    if key not in rec or rec[key] is None:
        return None
    t = as_text(rec[key])
    return None if t == "" else t[:10]


def integer_id(rec):
    v = rec.get("id")
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and INT_PART.match(v):
        return int(v)
    return None


# ---------------------------------------------------------------- API pages


def api_records(data_dir):
    out = []
    for page in rows(data_dir, "api_pages"):
        doc = loads(page["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        for pos, rec in enumerate(doc["results"]):
            out.append({**{k: page[k] for k in ("page_id", "court", "fetch_run", "fetched_at")}, "position": pos, "rec": rec})
    return out


def api_row(rec, court):
    filing = date10(rec, "date_created")
    y, m = year_month(filing, None)
    return (
        given(rec, "id"), court, "federal", filing, date10(rec, "date_filed"), given(rec, "case_name"), 1,
        "courtlistener", y, m,
    )


def normalize_api(data_dir):
    return [(r["page_id"], r["position"], *api_row(r["rec"], r["court"])) for r in api_records(data_dir) if isinstance(r["rec"], dict)]


def listed(data_dir):
    return {r["court_slug"] for r in rows(data_dir, "feed_courts") if r["listed"]}


def filed(rec):
    v = rec.get("date_filed")
    return v if isinstance(v, str) else None


def in_window(rec, start="2014-01-01", end="2024-12-31"):
    f = filed(rec)
    return f is not None and start <= f[:10] <= end


def rank_key(r):
    i = integer_id(r["rec"]) if isinstance(r["rec"], dict) else None
    return (i is None, i if i is not None else 0, r["page_id"], r["position"])


def api_window_select(data_dir, cap=5000):
    courts = listed(data_dir)
    kept = [r for r in api_records(data_dir) if r["court"] in courts and isinstance(r["rec"], dict) and in_window(r["rec"])]
    out = []
    by_court = {}
    for r in kept:
        by_court.setdefault(r["court"], []).append(r)
    for court, recs in by_court.items():
        for rank, r in enumerate(sorted(recs, key=rank_key)[:cap], start=1):
            out.append((r["page_id"], r["position"], court, integer_id(r["rec"]), rank))
    return out


def latest_by_key(records):
    best = {}
    copies = {}
    for r in records:
        if not isinstance(r["rec"], dict):
            continue
        i = integer_id(r["rec"])
        if i is None:
            continue
        k = (r["court"], i)
        copies[k] = copies.get(k, 0) + 1
        order = (r["fetched_at"], r["page_id"], r["position"])
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return {k: (v[1], copies[k]) for k, v in best.items()}


def api_record_latest(data_dir):
    out = []
    for (court, i), (r, n) in latest_by_key(api_records(data_dir)).items():
        rec = r["rec"]
        out.append((court, i, r["page_id"], r["fetched_at"], n, as_text(rec.get("case_name")), as_text(rec.get("date_modified"))))
    return out


def ingest_api(data_dir, cap=5000, courts=None):
    courts = listed(data_dir) if courts is None else courts
    records = [r for r in api_records(data_dir) if r["court"] in courts and isinstance(r["rec"], dict)]
    latest = [r for r, _ in latest_by_key(records).values()]
    unkeyed = [r for r in records if integer_id(r["rec"]) is None]
    kept = [r for r in latest + unkeyed if in_window(r["rec"])]
    by_court = {}
    for r in kept:
        by_court.setdefault(r["court"], []).append(r)
    out = []
    for court, recs in by_court.items():
        out += [api_row(r["rec"], court) for r in sorted(recs, key=rank_key)[:cap]]
    return out


def api_page_gaps(data_dir):
    groups = {}
    for p in rows(data_dir, "api_pages"):
        groups.setdefault((p["fetch_run"], p["court"]), []).append(p)
    out = []
    for (run, court), pages in groups.items():
        nos = {p["page_no"] for p in pages}
        mx = max(nos)
        last = False
        unreadable = 0
        for p in pages:
            doc = loads(p["body"])
            if not isinstance(doc, dict):
                unreadable += 1
            elif "next" in doc and doc["next"] is None:
                last = True
        out.append((run, court, len(pages), len(nos), mx, tuple(n for n in range(1, mx + 1) if n not in nos), last, unreadable))
    return out


def canon(v):
    return json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def api_record_changes(data_dir):
    groups = {}
    for r in api_records(data_dir):
        if isinstance(r["rec"], dict) and integer_id(r["rec"]) is not None:
            groups.setdefault((r["court"], integer_id(r["rec"])), []).append(r)
    out = []
    for (court, i), recs in groups.items():
        versions = {canon(r["rec"]) for r in recs}
        if len(versions) < 2:
            continue
        keys = set().union(*[r["rec"].keys() for r in recs])
        changed = sorted(
            k for k in keys
            if len({canon(r["rec"][k]) if k in r["rec"] else "\0absent" for r in recs}) > 1
        )
        fetched = [r["fetched_at"] for r in recs]
        out.append((court, i, len(recs), len(versions), min(fetched), max(fetched), tuple(changed)))
    return out


# ---------------------------------------------------------------- bulk files


def case_files(data_dir):
    out = []
    for f in rows(data_dir, "bulk_files"):
        if not CASE_FILE.match(f["path"]):
            continue
        content = f["content"] or b""
        doc = None
        readable = False
        if content:
            try:
                text = content.decode("utf-8")
                doc = json.loads(text)
                readable = True
            except (UnicodeDecodeError, ValueError):
                doc = None
        folder = f["path"].split("/")[0]
        out.append({"path": f["path"], "folder": folder, "file_name": f["path"].rsplit("/", 1)[1], "length": f["length"], "readable": readable, "doc": doc})
    return out


def elements(doc):
    if isinstance(doc, list):
        return list(enumerate(doc))
    if isinstance(doc, dict):
        if "cases" in doc:
            return list(enumerate(doc["cases"])) if isinstance(doc["cases"], list) else []
        return [(0, doc)]
    return []


def bulk_cases(data_dir):
    out = []
    for f in case_files(data_dir):
        if f["readable"]:
            for pos, rec in elements(f["doc"]):
                if isinstance(rec, dict):
                    out.append({**f, "position": pos, "rec": rec})
    return out


def bulk_court(rec):
    if "court" not in rec:
        return "absent", ""
    c = rec["court"]
    if c is None:
        return "null", None
    if isinstance(c, dict):
        if "slug" in c:
            return "object", as_text(c["slug"])
        if "name" in c:
            return "object", as_text(c["name"])
        return "object", ""
    if isinstance(c, str):
        return "text", c
    return "other", json.dumps(c, separators=(",", ":"))


def bulk_date(rec):
    if "decision_date" in rec:
        return as_text(rec["decision_date"])
    if "date" in rec:
        return as_text(rec["date"])
    return ""


def opinions_length(rec):
    o = rec.get("opinions")
    return len(o) if isinstance(o, list) else None


def bulk_row(rec):
    d = bulk_date(rec)
    y, m = year_month(d, 0)
    first = d[:10] if d is not None else None
    n = opinions_length(rec)
    return (given(rec, "id"), bulk_court(rec)[1], "state", first, first, given(rec, "name"), max(n or 1, 1), "cap", y, m)


def normalize_bulk(data_dir):
    return [(c["path"], c["position"], *bulk_row(c["rec"])) for c in bulk_cases(data_dir)]


def bulk_json_scan(data_dir):
    return [(f["path"], f["folder"], f["file_name"], f["length"], f["readable"]) for f in case_files(data_dir)]


def bulk_shape_flatten(data_dir):
    return [(c["path"], c["position"], given(c["rec"], "id"), canon(c["rec"])) for c in bulk_cases(data_dir)]


def bulk_skip_malformed(data_dir):
    out = []
    for f in case_files(data_dir):
        if not f["readable"]:
            out.append((f["path"], None))
            continue
        doc = f["doc"]
        if isinstance(doc, dict) and "cases" in doc and not isinstance(doc["cases"], list):
            out.append((f["path"], None))
            continue
        for pos, rec in elements(doc) if isinstance(doc, (list, dict)) else []:
            if not isinstance(rec, dict):
                out.append((f["path"], pos))
    return out


def bulk_limit(data_dir, n=1000):
    cases = bulk_cases(data_dir)
    cases.sort(key=lambda c: (c["folder"] != "json", c["folder"], c["file_name"], c["position"]))
    if n:
        cases = cases[:n]
    return [(i + 1, c["path"], c["position"], given(c["rec"], "id")) for i, c in enumerate(cases)]


def bulk_volume_stats(data_dir):
    files = case_files(data_dir)
    cases = bulk_cases(data_dir)
    out = []
    for folder in sorted({f["folder"] for f in files}):
        fs = [f for f in files if f["folder"] == folder]
        cs = [c for c in cases if c["folder"] == folder]
        ids = {given(c["rec"], "id") for c in cs} - {None}
        readable = sum(f["readable"] for f in fs)
        out.append((folder, len(fs), readable, len(fs) - readable, len(cs), len(ids), sum(f["length"] for f in fs)))
    return out


def bulk_file_inventory(data_dir):
    files = case_files(data_dir)
    if not files:
        return [(None, 0, (), "missing")]
    out = []
    for folder in sorted({f["folder"] for f in files}):
        paths = sorted((f["path"] for f in files if f["folder"] == folder), key=lambda p: p.encode("utf-8"))
        out.append((folder, len(paths), tuple(paths[:10]), "ready"))
    return out


# ---------------------------------------------------------------- archive


def line_status(line):
    doc = loads(line)
    if isinstance(doc, dict):
        return "ok", doc
    if line.strip() == "":
        return "empty", None
    return "invalid", None


def feed_of(archive):
    if archive.startswith("api_opinions_"):
        return "api"
    if archive.startswith("bulk_cases_"):
        return "bulk"
    return None


def archive_scan(data_dir):
    out = []
    for r in rows(data_dir, "archive_lines"):
        status, doc = line_status(r["line"])
        rid = as_text(doc.get("id")) if doc else None
        ing = as_text(doc.get("_ingested_at")) if doc else None
        out.append((r["line_id"], r["archive"], r["line_no"], feed_of(r["archive"]), status, rid, ing))
    return out


def archive_integrity(data_dir):
    files = {}
    for r in rows(data_dir, "archive_lines"):
        files.setdefault(r["archive"], []).append(r)
    content = {a: tuple(x["line"] for x in sorted(ls, key=lambda x: x["line_no"])) for a, ls in files.items()}
    out = []
    for a, ls in files.items():
        st = [line_status(x["line"])[0] for x in ls]
        last = line_status(max(ls, key=lambda x: x["line_no"])["line"])[0] == "invalid"
        twins = tuple(sorted(b for b in files if b != a and content[b] == content[a]))
        out.append((a, feed_of(a), len(ls), st.count("ok"), st.count("empty"), st.count("invalid"), last, twins))
    return out


def rebuild_from_archive(data_dir):
    out = []
    for r in rows(data_dir, "archive_lines"):
        status, doc = line_status(r["line"])
        feed = feed_of(r["archive"])
        if status != "ok" or feed is None:
            continue
        if feed == "api":
            out.append(api_row(doc, given(doc, "_source_court")))
        else:
            out.append(bulk_row(doc))
    return out


# ---------------------------------------------------------------- streams and clusters


def stream_api_ingest(data_dir, courts=None):
    recs = [r for r in api_records(data_dir) if courts is None or r["court"] in courts]
    out = []
    for (court, _), (r, _) in latest_by_key(recs).items():
        if in_window(r["rec"]):
            out.append(api_row(r["rec"], court))
    return out


def stream_year_counts(data_dir):
    counts = {}
    for (court, _), (r, _) in latest_by_key(api_records(data_dir)).items():
        f = filed(r["rec"])
        if f is not None and re.match(r"^[0-9]{4}", f):
            k = (court, int(f[:4]))
            counts[k] = counts.get(k, 0) + 1
    return [(c, y, n) for (c, y), n in counts.items()]


def stream_late_pages(data_dir, threshold=3600):
    pages = rows(data_dir, "api_pages")
    latest = {}
    for p in pages:
        k = (p["fetch_run"], p["court"], p["page_no"])
        latest[k] = max(latest.get(k, p["fetched_at"]), p["fetched_at"])
    out = []
    for p in pages:
        prev = latest.get((p["fetch_run"], p["court"], p["page_no"] - 1))
        if p["page_no"] > 1 and prev is not None:
            lag = (p["fetched_at"] - prev).total_seconds() // 1
            if lag > threshold:
                out.append((p["page_id"], p["fetch_run"], p["court"], p["page_no"], int(lag)))
    return out


def loose(text):
    return re.sub(r"\s+", " ", text.strip()).lower()


def duplicate_case_clusters(data_dir):
    cases = bulk_cases(data_dir)
    nodes = [(c["path"], c["position"]) for c in cases]
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    groups = {}
    for c in cases:
        n = (c["path"], c["position"])
        cid = given(c["rec"], "id")
        if cid not in (None, ""):
            groups.setdefault(("id", cid), []).append(n)
        name = given(c["rec"], "name")
        d = as_text(c["rec"].get("decision_date"))
        if name and d and loose(name):
            groups.setdefault(("nd", loose(name), d), []).append(n)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[a] = b
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    out = []
    for members in comps.values():
        if len(members) > 1:
            smallest = min(members, key=lambda x: (x[0].encode("utf-8"), x[1]))
            out += [(p, pos, smallest[0], smallest[1], len(members)) for p, pos in members]
    return out
