"""A plain-Python model of the landed-document rules, used as a brute-force reference.

It reads the feed documents with the json module and applies accepted documents
one at a time, in load order, to dictionaries keyed like the stored tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import duckdb

LOOSE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})( ([AaPp][Mm]))?$")
STAMP = re.compile(r"(\d{8}T\d{6})[^/]*$")


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = LOOSE.match(text)
    if not m:
        return None
    d, mo, y, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    marker = m.group(8)
    if marker:
        if not 1 <= h <= 12:
            return None
        h = h % 12 + (12 if marker.upper() == "PM" else 0)
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def text_of(v):
    """JSON scalar as the text Spark's reader gives for a string field."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def whole(v):
    t = text_of(v)
    if t is None:
        return None
    t = t.strip()
    if re.fullmatch(r"[+-]?\d+", t):
        n = int(t)
        return n if -(2**63) <= n < 2**63 else None
    return None


def number(v):
    t = text_of(v)
    if t is None:
        return None
    try:
        x = float(t.strip())
    except ValueError:
        return None
    return x


def load_docs(tables_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT ON (file_name) file_name, landed_at, body FROM read_parquet('{tables_dir}/feed_docs.parquet')"
    ).fetchall()
    docs = []
    for name, landed, body in rows:
        m = STAMP.search(name)
        stamp = dt.datetime.strptime(m.group(1), "%Y%m%dT%H%M%S") if m else None
        try:
            obj = json.loads(body)
        except ValueError:
            obj = None
        docs.append({"file_name": name, "landed_at": landed, "fetched_at": stamp, "obj": obj})
    docs.sort(key=lambda d: (d["fetched_at"] is not None, d["fetched_at"] or dt.datetime.min, d["file_name"]))
    return docs


def accepted(doc):
    obj = doc["obj"]
    if not isinstance(obj, dict):
        return False
    st, pr = obj.get("stations"), obj.get("prices")
    if not isinstance(st, list) or not isinstance(pr, list):
        return False
    skeys, pkeys = set(), set()
    for s in st:
        if not isinstance(s, dict):
            return False
        loc = s.get("location")
        if not isinstance(loc, dict):
            return False
        code, lat, lon = whole(s.get("code")), number(loc.get("latitude")), number(loc.get("longitude"))
        if code is None or lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
            return False
        if (code, lat, lon) in skeys:
            return False
        skeys.add((code, lat, lon))
    for p in pr:
        if not isinstance(p, dict):
            return False
        code = whole(p.get("stationcode"))
        if code is None or parse_time(p.get("lastupdated")) is None:
            return False
        if p.get("price") is not None and number(p.get("price")) is None:
            return False
        key = (code, p.get("lastupdated"), p.get("fueltype"))
        if key in pkeys:
            return False
        pkeys.add(key)
    return True


def price_value(v):
    x = number(v)
    return None if x is None or math.isnan(x) else x


def stored(tables_dir, table, columns):
    con = duckdb.connect()
    return con.execute(f"SELECT {', '.join(columns)} FROM read_parquet('{tables_dir}/{table}.parquet')").fetchall()


def apply_prices(tables_dir):
    table = {}
    for code, lu, fuel, price, state in stored(tables_dir, "fuel_prices", ["station_code", "last_updated", "fuel_type", "price", "state"]):
        table[(code, lu, fuel)] = (None if price is None or math.isnan(price) else price, state)
    for doc in load_docs(tables_dir):
        if not accepted(doc):
            continue
        for p in doc["obj"]["prices"]:
            table[(whole(p.get("stationcode")), p.get("lastupdated"), p.get("fueltype"))] = (
                price_value(p.get("price")),
                p.get("state"),
            )
    return [(k[0], k[1], k[2], v[0], v[1]) for k, v in table.items()]


def apply_stations(tables_dir):
    table = {}
    for code, lat, lon, name, brand, address, state in stored(
        tables_dir, "station", ["station_code", "lat", "lon", "name", "brand", "address", "state"]
    ):
        table[(code, lat, lon)] = (name, brand, address, state)
    for doc in load_docs(tables_dir):
        if not accepted(doc):
            continue
        for s in doc["obj"]["stations"]:
            loc = s["location"]
            key = (whole(s.get("code")), number(loc.get("latitude")), number(loc.get("longitude")))
            table[key] = (s.get("name"), s.get("brand"), s.get("address"), s.get("state"))
    return [(k[0], k[1], k[2], *v) for k, v in table.items()]


def apply_averages(tables_dir):
    table = {}
    for date, fuel, avg in stored(tables_dir, "average_fuel_prices", ["date", "fuel_type", "average_price"]):
        table[(date, fuel)] = avg
    for doc in load_docs(tables_dir):
        if not accepted(doc):
            continue
        groups = {}
        for p in doc["obj"]["prices"]:
            key = (parse_time(p.get("lastupdated")).date(), p.get("fueltype"))
            groups.setdefault(key, [])
            v = price_value(p.get("price"))
            if v is not None:
                groups[key].append(v)
        for key, vals in groups.items():
            table[key] = sum(vals) / len(vals) if vals else None
    return [(k[0], k[1], v) for k, v in table.items()]


def structural(doc):
    obj = doc["obj"]
    return isinstance(obj, dict) and isinstance(obj.get("stations"), list) and isinstance(obj.get("prices"), list)


def flat_prices(tables_dir):
    out = []
    for doc in load_docs(tables_dir):
        if not structural(doc):
            continue
        for p in doc["obj"]["prices"]:
            if not isinstance(p, dict):
                continue
            lu = text_of(p.get("lastupdated"))
            out.append((doc["file_name"], whole(p.get("stationcode")), text_of(p.get("state")), text_of(p.get("fueltype")),
                        price_value(p.get("price")), lu, parse_time(lu)))
    return out


def flat_stations(tables_dir):
    out = []
    for doc in load_docs(tables_dir):
        if not structural(doc):
            continue
        for s in doc["obj"]["stations"]:
            if not isinstance(s, dict):
                continue
            loc = s.get("location")
            lat = lon = None
            if isinstance(loc, dict):
                lat, lon = price_value(loc.get("latitude")), price_value(loc.get("longitude"))
            out.append((doc["file_name"], whole(s.get("code")), text_of(s.get("brand")), text_of(s.get("name")),
                        text_of(s.get("address")), text_of(s.get("state")), lat, lon))
    return out


def key_violations(tables_dir):
    counts = {}
    for f, code, _, fuel, _, lu, _ in flat_prices(tables_dir):
        counts[(f, code, lu, fuel)] = counts.get((f, code, lu, fuel), 0) + 1
    out = []
    for (f, code, lu, fuel), n in counts.items():
        if code is None or lu is None or fuel is None:
            out.append((f, code, lu, fuel, n, "null_key"))
        elif n > 1:
            out.append((f, code, lu, fuel, n, "repeated"))
    return out


def late_prices(tables_dir, hours=24):
    out = []
    for doc in load_docs(tables_dir):
        if not accepted(doc):
            continue
        for p in doc["obj"]["prices"]:
            t = parse_time(p.get("lastupdated"))
            lag = (doc["fetched_at"] - t).total_seconds() / 3600.0
            if lag > hours:
                out.append((doc["file_name"], whole(p.get("stationcode")), p.get("fueltype"), p.get("lastupdated"), lag))
    return out


def snapshot_daily_avg(tables_dir):
    out = []
    for doc in load_docs(tables_dir):
        if not structural(doc):
            continue
        prices = [p for p in doc["obj"]["prices"] if isinstance(p, dict)]
        if any(parse_time(text_of(p.get("lastupdated"))) is None for p in prices):
            continue
        groups = {}
        for p in prices:
            key = (parse_time(text_of(p.get("lastupdated"))).date(), text_of(p.get("fueltype")))
            groups.setdefault(key, []).append(price_value(p.get("price")))
        for (d, fuel), vals in groups.items():
            nums = [v for v in vals if v is not None]
            out.append((doc["file_name"], d, fuel, sum(nums) / len(nums) if nums else None, len(vals)))
    return out


def station_versions(tables_dir):
    """Per code, (fetched_at, file_name, version) of accepted documents listing it, last listing per document."""
    seq = {}
    for doc in load_docs(tables_dir):
        if not accepted(doc):
            continue
        seen = {}
        for s in doc["obj"]["stations"]:
            loc = s["location"]
            seen[whole(s.get("code"))] = (s.get("name"), s.get("brand"), s.get("address"), s.get("state"),
                                          number(loc.get("latitude")), number(loc.get("longitude")))
        for code, version in seen.items():
            seq.setdefault(code, []).append((doc["fetched_at"], doc["file_name"], version))
    return seq


def station_latest(tables_dir):
    return [(code, *entries[-1][2][:4], entries[-1][2][4], entries[-1][2][5], entries[-1][1])
            for code, entries in station_versions(tables_dir).items()]


def station_history(tables_dir):
    out = []
    for code, entries in station_versions(tables_dir).items():
        stretches = []
        for fetched, _, version in entries:
            if not stretches or stretches[-1][1] != version:
                stretches.append([fetched, version])
        for i, (start, version) in enumerate(stretches):
            stop = stretches[i + 1][0] if i + 1 < len(stretches) else None
            out.append((code, i + 1, *version, start, stop))
    return out


def price_versions(tables_dir):
    """Per price key, the (price, fetch time) pairs recorded for it in order; a stored price has no fetch time."""
    versions = {}
    for code, lu, fuel, price in stored(tables_dir, "fuel_prices", ["station_code", "last_updated", "fuel_type", "price"]):
        versions[(code, lu, fuel)] = [(None if price is None or math.isnan(price) else price, None)]
    for doc in filter(accepted, load_docs(tables_dir)):
        for p in doc["obj"]["prices"]:
            key = (whole(p.get("stationcode")), p.get("lastupdated"), p.get("fueltype"))
            versions.setdefault(key, []).append((price_value(p.get("price")), doc["fetched_at"]))
    return versions


def price_revisions(tables_dir):
    out = []
    for key, found in price_versions(tables_dir).items():
        revised = [at for (before, _), (price, at) in zip(found, found[1:]) if price != before]
        if revised:
            out.append((*key, len(revised), found[0][0], found[-1][0], revised[-1]))
    return out


def withdrawal(tables_dir, first, last):
    out = []
    for key, found in price_versions(tables_dir).items():
        left = [price for price, at in found if at is None or not first <= at.date() <= last]
        if not left or left[-1] != found[-1][0]:
            out.append((*key, "restored" if left else "removed", found[-1][0], left[-1] if left else None))
    return out


def refreshed_averages(tables_dir):
    table = {(d, f): avg for d, f, avg in stored(tables_dir, "average_fuel_prices", ["date", "fuel_type", "average_price"])}
    days = {}
    for (_, lu, fuel), found in price_versions(tables_dir).items():
        time = parse_time(lu)
        if time:
            touched, prices = days.setdefault((time.date(), fuel), [False, []])
            days[time.date(), fuel][0] = touched or found[-1][1] is not None
            prices += [found[-1][0]] * (found[-1][0] is not None)
    for key, (touched, prices) in days.items():
        if touched:
            table[key] = math.fsum(prices) / len(prices) if prices else None
    return [(*key, avg) for key, avg in table.items()]


def load_runs(tables_dir):
    """(job, run id, time, status, config) of the two events of every document's load."""
    last = {}
    for name, run in stored(tables_dir, "run_logs", ["pipeline_name", "run_id"]):
        last[name] = max(run, last.get(name, 0))
    out = []
    for doc in load_docs(tables_dir):
        feed = doc["file_name"].split("/")[1]
        name = f"fuel_ingest_{feed}"
        last[name] = last.get(name, 0) + 1
        config = json.dumps({"feed": feed, "file_name": doc["file_name"]}, separators=(",", ":"))
        for status in ("start", "success" if accepted(doc) else "fail"):
            out.append((name, last[name], doc["landed_at"], status, config))
    return out


JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def field_inventory(tables_dir):
    seen = {}

    def visit(feed, section, at, members, parent=""):
        for name, value in members.items():
            seen.setdefault((feed, section, parent + name, JSON_TYPES[type(value)]), []).append(at)
            if isinstance(value, dict):
                visit(feed, section, at, value, f"{parent}{name}.")

    for doc in load_docs(tables_dir):
        for section in ("stations", "prices"):
            items = doc["obj"].get(section) if isinstance(doc["obj"], dict) else None
            for item in items if isinstance(items, list) else []:
                if isinstance(item, dict):
                    visit(doc["file_name"].split("/")[1], section, doc["fetched_at"], item)
    return [(*key, len(times), min(times), max(times)) for key, times in seen.items()]


def answers_at_time(tables_dir):
    """Per lookup, the stations in its radius with the lowest price in force when it was asked, by trying them all."""
    places = {}
    for code, lat, lon in sorted(stored(tables_dir, "station", ["station_code", "lat", "lon"])):
        places.setdefault(code, (lat, lon))
    series = {}
    for (code, lu, fuel), found in price_versions(tables_dir).items():
        time, price = parse_time(lu), found[-1][0]
        if time and price is not None and code in places:
            series.setdefault(fuel, {}).setdefault(code, []).append((time, price))
    out = []
    columns = ["request_id", "requested_at", "lat", "lon", "radius_km", "upper(trim(fuel_type))"]
    for request, asked, lat, lon, radius, fuel in {r[0]: r for r in stored(tables_dir, "price_requests", columns)}.values():
        if lat is None or lon is None or not radius or radius <= 0:
            continue
        near = []
        for code, prices in series.get(fuel, {}).items():
            a, b = math.radians(lat), math.radians(places[code][0])
            half = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(places[code][1] - lon) / 2) ** 2
            km = 2 * 6371.0 * math.asin(min(1.0, math.sqrt(half)))
            known = max((p for p in prices if p[0] <= asked), default=None)
            if km <= radius and known:
                near.append((request, code, known[1], known[0], km))
        out += [row for row in near if row[2] == min(r[2] for r in near)]
    return out
