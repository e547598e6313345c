"""Plain-Python restatements of the warehouse rules, used as independent references in tests.

They read the same Parquet tables with pandas and follow the written rules line
by line, without Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

INT = re.compile(r"^-?[0-9]+$")


def integral(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, str) and INT.match(x):
        return int(x)
    return None


def text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def parse_log(lines: pd.DataFrame):
    """Returns (records, dirty): valid records (dicts) with repaired flag, and {offset: reason}."""
    seen = {}
    for off, rec, line in sorted(zip(lines.log_offset, lines.received_at, lines.line)):
        if line not in seen:
            seen[line] = (off, rec)
    recs, dirty = [], {}
    for line, (off, rec) in seen.items():
        try:
            doc = None if line.startswith("﻿") else json.loads(line)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            dirty[off] = "malformed"
            continue
        common = doc.get("common")
        if not isinstance(common, dict) or not isinstance(common.get("mid"), str) or common["mid"] == "":
            dirty[off] = "no_mid"
            continue
        ts = integral(doc.get("ts"))
        if ts is None:
            dirty[off] = "no_ts"
            continue
        start = doc.get("start")
        has_start = start is not None and start != ""
        if not has_start and not isinstance(doc.get("page"), dict):
            dirty[off] = "no_content"
            continue
        recs.append({"log_offset": off, "received_at": rec, "ts_ms": ts, "common": common, "doc": doc,
                     "kind": "start" if has_start else "page"})
    recs.sort(key=lambda r: (r["ts_ms"], r["log_offset"]))
    claimed = set()
    for r in recs:
        flag = r["common"].get("is_new")
        if flag == "1":
            if r["common"]["mid"] in claimed:
                flag = "0"
            else:
                claimed.add(r["common"]["mid"])
        r["is_new"] = text(flag)
    return recs, dirty


def page_rows(recs) -> pd.DataFrame:
    rows = []
    for r in recs:
        if r["kind"] != "page":
            continue
        c, p = r["common"], r["doc"]["page"]
        rows.append({
            "log_offset": r["log_offset"], "mid": c["mid"], "uid": text(c.get("uid")), "ar": text(c.get("ar")),
            "ch": text(c.get("ch")), "vc": text(c.get("vc")), "is_new": r["is_new"], "ts_ms": r["ts_ms"],
            "page_id": text(p.get("page_id")), "last_page_id": text(p.get("last_page_id")),
            "item": text(p.get("item")), "item_type": text(p.get("item_type")),
            "during_time": integral(p.get("during_time")),
        })
    return pd.DataFrame(rows)


def is_entry(last_page_id) -> bool:
    return last_page_id is None or last_page_id == ""


def bounces(pages: pd.DataFrame, timeout_ms: int = 10_000) -> set[int]:
    out = set()
    for _, g in pages.sort_values(["mid", "ts_ms", "log_offset"]).groupby("mid"):
        rows = list(g.itertuples())
        for i, r in enumerate(rows):
            if not is_entry(r.last_page_id):
                continue
            nxt = rows[i + 1] if i + 1 < len(rows) else None
            if nxt is None or nxt.ts_ms - r.ts_ms >= timeout_ms or is_entry(nxt.last_page_id):
                out.add(r.log_offset)
    return out


def unique_visits(pages: pd.DataFrame) -> dict[tuple[str, dt.date], int]:
    out = {}
    for r in pages.sort_values(["ts_ms", "log_offset"]).itertuples():
        if not is_entry(r.last_page_id):
            continue
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(r.ts_ms))).date()
        out.setdefault((r.mid, day), r.log_offset)
    return out


def tokens(phrase: str, terms: set[str]) -> list[tuple[int, str]]:
    """(pos, token) of a lower-cased phrase: non-Han word runs, dictionary terms and uncovered Han characters."""
    import regex

    p = phrase.lower()
    out = [(m.start(), m.group()) for m in regex.finditer(r"[\p{L}\p{N}--\p{Han}]+", p, flags=regex.V1)]
    longest = max((len(t) for t in terms), default=0)
    for m in regex.finditer(r"\p{Han}+", p):
        run, base = m.group(), m.start()
        covered = [False] * len(run)
        for i in range(len(run)):
            for n in range(1, min(longest, len(run) - i) + 1):
                if run[i:i + n] in terms:
                    out.append((base + i, run[i:i + n]))
                    for k in range(i, i + n):
                        covered[k] = True
        out += [(base + i, ch) for i, ch in enumerate(run) if not covered[i]]
    return sorted(out)


def _image(text_value):
    if not isinstance(text_value, str):
        return {}
    try:
        doc = json.loads(text_value)
    except ValueError:
        return {}
    return {k: text(v) for k, v in doc.items()} if isinstance(doc, dict) else {}


def route(changes: pd.DataFrame, rules: pd.DataFrame):
    """(routed rows, unrouted seqs): routing of non-delete changes by the live rule version."""
    env = changes.drop_duplicates("seq")
    rule_rows = sorted(rules.itertuples(), key=lambda r: (r.commit_time, r.seq))
    routed, unrouted = [], []
    for c in env.itertuples():
        op = c.op.lower()
        kind = "insert" if op in ("create", "read") else op
        if kind == "delete":
            continue
        table = c.topic.split(".")[2]
        live = None
        for r in rule_rows:
            if r.source_table == table and r.operate_type == kind and r.commit_time <= c.commit_time:
                live = r
        if live is None or live.op == "DELETE":
            unrouted.append(c.seq)
            continue
        if live.sink_type not in ("kafka", "hbase"):
            continue
        listed = live.sink_columns.split(",")
        data = {k: v for k, v in _image(c.after).items() if k in listed}
        routed.append({"seq": c.seq, "sink_type": live.sink_type, "sink_table": live.sink_table,
                       "sink_pk": live.sink_pk, "data": data})
    return routed, unrouted


def dimension_state(routed) -> dict:
    state = {}
    for r in sorted((r for r in routed if r["sink_type"] == "hbase"), key=lambda r: r["seq"]):
        key = r["data"].get(r["sink_pk"] or "id")
        if key is None:
            continue
        row = state.setdefault((r["sink_table"], key), [{}, None])
        row[0].update(r["data"])
        row[1] = r["seq"]
    return state
