"""Plain-Python versions of the model's rules, applied one batch at a time.

These follow the rules row by row, with dictionaries and loops, so that the
Spark folds can be checked against an independent reading of the same rules.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from collections import defaultdict

import pyarrow.parquet as pq

WORLD_START = dt.date(1900, 1, 1)
OPEN_END = dt.date(9999, 12, 31)


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            s += f".{v.microsecond:06d}".rstrip("0")
        return s
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def md5(parts, null_token=None) -> str | None:
    out = []
    for p in parts:
        t = text(p)
        if t is None:
            if null_token is None:
                return None
            t = null_token
        out.append(t)
    return hashlib.md5("".join(out).encode("utf-8")).hexdigest()


def freeze(r: dict, cols) -> tuple:
    return tuple(r[c] for c in cols)


def batches(daily: list[dict], cols):
    """Distinct rows per extract date, in date order."""
    by = defaultdict(set)
    for r in daily:
        by[r["extract_date"]].add(freeze(r, cols))
    for d in sorted(by):
        yield d, [dict(zip(cols, t)) for t in by[d]]


def clean(batch_rows: list[dict], key: str, required) -> dict:
    """One row per key: keys with differing rows or NULL required values are dropped."""
    per = defaultdict(list)
    for r in batch_rows:
        per[r[key]].append(r)
    out = {}
    for k, rs in per.items():
        if len(rs) > 1:
            continue
        if any(rs[0][c] is None for c in required):
            continue
        out[k] = rs[0]
    return out


# ---------------------------------------------------------------- plans

PLAN_COLS = ["subscription_id", "subscription_name", "max_contents_per_month", "created_at", "updated_at"]


def dim_subscription(folder, only=None, rekey=True):
    dim = {}
    for r in rows(folder, "subscriptions_historical"):
        dim[r["subscription_id"]] = dict(r, subscription_key=md5(freeze(r, PLAN_COLS)))
    for d, rs in batches(rows(folder, "subscriptions_daily"), PLAN_COLS + ["extract_date"]):
        if only is not None and d != only:
            continue
        for k, r in clean(rs, "subscription_id", PLAN_COLS).items():
            cur = dim.get(k)
            if cur is None:
                dim[k] = dict(r, subscription_key=md5(freeze(r, PLAN_COLS)))
            elif any(cur[c] != r[c] for c in ["subscription_name", "max_contents_per_month", "updated_at"]):
                key = md5(freeze(r, PLAN_COLS)) if rekey else cur["subscription_key"]
                dim[k] = dict(r, subscription_key=key)
    out = [tuple([v["subscription_key"]] + [v[c] for c in PLAN_COLS]) for v in dim.values()]
    out.append(("NA", -1, "No Aplica", 0, dt.datetime(1900, 1, 1), dt.datetime(1900, 1, 1)))
    return out


# ---------------------------------------------------------------- accounts

ACCOUNT_COLS = ["account_id", "account_name", "email", "created_at", "updated_at"]
ACCOUNT_REQUIRED = ["account_name", "email", "created_at"]


def dim_account(folder, only=None, through=None):
    versions = defaultdict(list)
    hist = {freeze(r, ACCOUNT_COLS) for r in rows(folder, "accounts_historical")}
    for k, r in clean([dict(zip(ACCOUNT_COLS, t)) for t in hist], "account_id", ACCOUNT_REQUIRED).items():
        versions[k].append(dict(r, account_key=md5(freeze(r, ACCOUNT_COLS)), valid_from=WORLD_START,
                                valid_to=OPEN_END, is_current=True))
    for d, rs in batches(rows(folder, "accounts_daily"), ACCOUNT_COLS + ["extract_date"]):
        if only is not None and d != only:
            continue
        if through is not None and d > through:
            continue
        for k, r in clean(rs, "account_id", ACCOUNT_REQUIRED).items():
            day = r["updated_at"].date()
            cur = next((v for v in versions[k] if v["is_current"]), None)
            if cur is not None and day < cur["valid_from"]:
                continue
            if cur is None or cur["account_name"] != r["account_name"] or cur["email"] != r["email"]:
                if cur is not None:
                    cur["valid_to"] = day - dt.timedelta(days=1)
                    cur["is_current"] = False
                versions[k].append(dict({c: r[c] for c in ACCOUNT_COLS}, account_key=md5(freeze(r, ACCOUNT_COLS)),
                                        valid_from=day, valid_to=OPEN_END, is_current=True))
    out = []
    for vs in versions.values():
        for v in vs:
            out.append((v["account_key"], *[v[c] for c in ACCOUNT_COLS], v["valid_from"], v["valid_to"],
                        v["is_current"]))
    out.append(("NA", None, "No Aplica", "na@example.com", None, None, WORLD_START, OPEN_END, True))
    return out


# ---------------------------------------------------------------- contents

CONTENT_COLS = ["content_id", "account_id", "title", "description", "content_type", "created_at", "updated_at"]
CONTENT_KEY = ["content_id", "title", "description", "content_type", "category", "duration", "created_at",
               "updated_at"]


def _round_half_even(x):
    return None if x is None else int(round(x))


def flatten(attr_rows):
    out = defaultdict(lambda: {"category": None, "duration": None, "at": None})
    for a in attr_rows:
        o = out[a["content_id"]]
        if a["attribute_name"] == "Categoría" and a["string_value"] is not None:
            o["category"] = a["string_value"] if o["category"] is None else max(o["category"], a["string_value"])
        if a["attribute_name"] == "Duración" and a["decimal_value"] is not None:
            o["duration"] = a["decimal_value"] if o["duration"] is None else max(o["duration"], a["decimal_value"])
        if a.get("created_at") is not None:
            o["at"] = a["created_at"] if o["at"] is None else max(o["at"], a["created_at"])
    for o in out.values():
        o["duration"] = _round_half_even(o["duration"])
    return out


def content_initial(folder):
    versions = defaultdict(list)
    hist = {freeze(r, CONTENT_COLS) for r in rows(folder, "contents_historical")}
    flat = flatten(rows(folder, "content_attributes_historical"))
    for k, r in clean([dict(zip(CONTENT_COLS, t)) for t in hist], "content_id", ["title", "content_type"]).items():
        f = flat.get(k, {"category": None, "duration": None})
        v = {c: r[c] for c in CONTENT_COLS if c != "account_id"}
        v.update(category=f["category"], duration=f["duration"])
        v.update(content_key=md5([v[c] for c in CONTENT_KEY], "NA"), valid_from=WORLD_START, valid_to=OPEN_END,
                 is_current=True)
        versions[k].append(v)
    return versions


def content_batches(folder):
    attrs_by = defaultdict(list)
    for a in rows(folder, "content_attributes_daily"):
        attrs_by[a["extract_date"]].append(a)
    daily = {d: rs for d, rs in batches(rows(folder, "contents_daily"), CONTENT_COLS + ["extract_date"])}
    for d in sorted(set(daily) | set(attrs_by)):
        per = defaultdict(list)
        for r in daily.get(d, []):
            per[r["content_id"]].append(r)
        conflicts = {k for k, rs in per.items() if len(rs) > 1}
        flat = flatten(attrs_by.get(d, []))
        ids = (set(per) | set(flat)) - conflicts
        yield d, {k: (per[k][0] if k in per else None, flat.get(k)) for k in ids}


def apply_content_batch(versions, batch, flags=None):
    for k, (row, attr) in batch.items():
        vs = versions[k]
        cur = next((v for v in vs if v["is_current"]), None)

        def pick(c):
            if row is not None and row[c] is not None:
                return row[c]
            return cur[c] if cur else None

        def pick_attr(c):
            if attr is not None and attr[c] is not None:
                return attr[c]
            return cur[c] if cur else None

        m = {c: pick(c) for c in ["title", "description", "content_type"]}
        m.update(category=pick_attr("category"), duration=pick_attr("duration"))
        changed_at = row["updated_at"] if row is not None else (attr["at"] if attr else None)
        day = changed_at.date() if changed_at else None
        if cur is None:
            flag, t2 = "I", False
        else:
            t1 = any(m[c] != cur[c] for c in ["title", "description"])
            t2 = any(m[c] != cur[c] for c in ["content_type", "category", "duration"])
            flag = "U" if (t1 or t2) else "S"
        if flags is not None:
            flags[k] = (flag, "2" if flag == "U" and t2 else "1", cur["content_key"] if cur else None)
        if day is None or (cur is not None and day < cur["valid_from"]):
            continue
        if flag == "I":
            if m["title"] is None or m["content_type"] is None:
                continue
            v = dict(m, content_id=k, created_at=row["created_at"], updated_at=changed_at)
        elif flag == "U" and t2:
            cur["valid_to"] = day - dt.timedelta(days=1)
            cur["is_current"] = False
            v = dict(m, content_id=k, created_at=cur["created_at"], updated_at=changed_at)
        elif flag == "U":
            for old in vs:
                old.update(title=m["title"], description=m["description"], updated_at=changed_at)
            continue
        else:
            continue
        v.update(content_key=md5([v[c] for c in CONTENT_KEY], "NA"), valid_from=day, valid_to=OPEN_END,
                 is_current=True)
        vs.append(v)


DIM_CONTENT_COLS = ["content_key", "content_id", "title", "description", "content_type", "category", "duration",
                    "created_at", "updated_at", "valid_from", "valid_to", "is_current"]


def content_rows(versions):
    out = [tuple(v[c] for c in DIM_CONTENT_COLS) for vs in versions.values() for v in vs]
    out.append(("NA", None, "No Aplica", None, "NA", None, None, dt.datetime(1900, 1, 1), dt.datetime(1900, 1, 1),
                WORLD_START, OPEN_END, True))
    return out


def dim_content(folder, only_first=False):
    versions = content_initial(folder)
    for i, (_, batch) in enumerate(content_batches(folder)):
        if only_first and i > 0:
            break
        apply_content_batch(versions, batch)
    return content_rows(versions)


# ---------------------------------------------------------------- products


def dim_product(folder):
    versions = defaultdict(list)
    cols = ["product_id", "description", "category", "extract_date"]
    for d, rs in batches(rows(folder, "product_extracts"), cols):
        for k, r in clean(rs, "product_id", []).items():
            vs = versions[k]
            cur = next((v for v in vs if v["is_current"]), None)
            new = dict(product_id=k, description=r["description"], category=r["category"], valid_from=d,
                       valid_to=OPEN_END, is_current=True,
                       product_key=md5([k, r["description"], r["category"], d], "NA"))
            if cur is None:
                vs.append(new)
            elif cur["category"] != r["category"]:
                cur["valid_to"] = d - dt.timedelta(days=1)
                cur["is_current"] = False
                vs.append(new)
            elif cur["description"] != r["description"]:
                for v in vs:
                    v["description"] = r["description"]
    return [(v["product_key"], v["product_id"], v["description"], v["category"], v["valid_from"], v["valid_to"],
             v["is_current"]) for vs in versions.values() for v in vs]


# ---------------------------------------------------------------- facts


def lookup(versions_by_id, id_, day, key):
    if id_ is None or day is None:
        return "NA"
    for v in versions_by_id.get(id_, []):
        if v[-3] <= day <= v[-2]:
            return v[key]
    return "NA"


def index(dim_rows, id_pos):
    out = defaultdict(list)
    for r in dim_rows:
        if r[id_pos] is not None:
            out[r[id_pos]].append(r)
    return out


def date_key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def fact_content_creation(folder, only_first=False, with_daily=True):
    accounts = index(dim_account(folder), 1)
    contents = index(dim_content(folder), 1)
    lo, hi = dt.date(2010, 1, 1), dt.date(2030, 12, 31)

    def resolve(r):
        day = r["created_at"].date()
        return (lookup(contents, r["content_id"], day, 0), lookup(accounts, r["account_id"], day, 0), date_key(day))

    def valid(r):
        return r["created_at"] is not None and lo <= r["created_at"].date() <= hi

    fact = {resolve(r) for r in rows(folder, "contents_historical") if valid(r)}
    mark = max((f[2] for f in fact), default=0)
    if with_daily:
        by = defaultdict(list)
        for r in rows(folder, "contents_daily"):
            by[r["extract_date"]].append(r)
        for i, d in enumerate(sorted(by)):
            if only_first and i > 0:
                break
            added = {resolve(r) for r in by[d] if valid(r) and date_key(r["created_at"].date()) > mark}
            fact |= added
            mark = max([mark] + [f[2] for f in added])
    return fact


def subscription_facts(folder, kind="snapshot", only_first=False, by="surrogate"):
    accounts_rows = dim_account(folder)
    accounts = index(accounts_rows, 1)
    key_to_id = {r[0]: r[1] for r in accounts_rows if r[1] is not None}
    plans = {r[1]: r[0] for r in dim_subscription(folder)}
    hist = rows(folder, "accounts_subscription_historical")

    def resolve(r, day_for_key):
        a = lookup(accounts, r["account_id"], r["start_date"], 0)
        p = plans.get(r["subscription_id"], "NA") if r["subscription_id"] is not None else "NA"
        return (a, p, date_key(day_for_key) if day_for_key else None)

    if kind == "snapshot":
        seed_day = max(r["start_date"] for r in hist if r["start_date"] is not None)
        fact = {resolve(r, seed_day) for r in hist}
    else:
        fact = {resolve(r, r["start_date"]) for r in hist if r["start_date"] is not None}
    by_batch = defaultdict(list)
    for r in rows(folder, "accounts_subscription_daily"):
        by_batch[r["extract_date"]].append(r)
    for i, d in enumerate(sorted(by_batch)):
        if only_first and i > 0:
            break
        batch = by_batch[d]
        if kind == "snapshot":
            mark = max((f[2] for f in fact), default=0)
            fact |= {resolve(r, r["start_date"]) for r in batch if date_key(r["start_date"]) > mark}
        elif by == "surrogate":
            present = {f[0] for f in fact}
            fact |= {x for x in (resolve(r, r["start_date"]) for r in batch) if x[0] == "NA" or x[0] not in present}
        else:
            present_ids = {key_to_id[f[0]] for f in fact if f[0] in key_to_id}
            fact |= {resolve(r, r["start_date"]) for r in batch
                     if r["account_id"] is None or r["account_id"] not in accounts
                     or r["account_id"] not in present_ids}
    return fact


def plan_changers(fact, key_to_id=None):
    plans = defaultdict(set)
    for a, p, _ in fact:
        if key_to_id is None:
            plans[a].add(p)
        elif a in key_to_id:
            plans[key_to_id[a]].add(p)
    return sum(1 for v in plans.values() if len(v) > 1)


del math
