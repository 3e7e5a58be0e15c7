"""A plain-Python model of the staging rules, used to check the Spark jobs.

It reads the landed tables with pyarrow, parses bodies with the json module and
applies each rule row by row. It is slow and single-process on purpose: it
shares no code with the library, so agreement between the two is evidence.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

KEYS = {"listing": "page", "movie": "movie_id", "person": "person_id"}
FILES = {"listing": "listing_pages", "movie": "movie_details", "person": "person_details"}
MEASURES = ["popularity", "budget", "revenue", "vote_count", "vote_average", "runtime"]
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _num(v, kind):
    if isinstance(v, bool) or v is None:
        return None
    if kind == "int":
        return v if isinstance(v, int) else None
    return float(v) if isinstance(v, (int, float)) else None


def _text(v):
    return v if isinstance(v, str) else None


def _fits(v):
    return v is None or -(2**31) <= v <= 2**31 - 1


def _long(s):
    return s is not None and len(s.encode("utf-8")) > 255


def iso_date(s):
    if s is None or not ISO.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def release_year(s):
    if s is None:
        return None
    head = s[:4]
    return int(head) if len(head) == 4 and all(c in "0123456789" for c in head) else None


def birth_country(p):
    if p is None or p == "":
        return "N/A"
    return p.split(", ")[-1]


def language(body):
    sl = body.get("spoken_languages")
    if isinstance(sl, list) and sl and isinstance(sl[0], dict) and "name" in sl[0]:
        return _text(sl[0]["name"])
    return "Desconocido"


class Model:
    def __init__(self, tables_dir: str):
        self.rows = {}
        for kind, name in FILES.items():
            t = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
            self.rows[kind] = t
        self._decode()
        self._choose()
        self._slots()
        self._check()

    def _decode(self):
        self.decoded = {}
        for kind, rows in self.rows.items():
            seen = {}
            for r in rows:
                body = None
                ok = False
                if r["status"] == 200 and r["body"] is not None:
                    try:
                        body = json.loads(r["body"])
                        ok = isinstance(body, dict)
                    except ValueError:
                        ok = False
                if r["status"] != 200:
                    err = "status"
                elif r["body"] is None:
                    err = "null_body"
                elif not ok:
                    err = "unparsable"
                else:
                    err = None
                seen[r["fetch_id"]] = {
                    "kind": kind,
                    "fetch_id": r["fetch_id"],
                    "run_date": r["run_date"],
                    "request_key": r[KEYS[kind]],
                    "status": r["status"],
                    "fetched_at": r["fetched_at"],
                    "usable": ok,
                    "error": err,
                    "late": r["fetched_at"].astimezone(dt.timezone.utc).date() > r["run_date"],
                    "field_count": len(body) if ok else None,
                    "body": body if ok else None,
                }
            self.decoded[kind] = list(seen.values())

    def _choose(self):
        self.chosen = {}
        self.responses = {}
        for kind, rows in self.decoded.items():
            best, count = {}, {}
            for r in rows:
                k = (r["run_date"], r["request_key"])
                count[k] = count.get(k, 0) + 1
                if r["usable"]:
                    cur = best.get(k)
                    if cur is None or (r["fetched_at"], r["fetch_id"]) > (cur["fetched_at"], cur["fetch_id"]):
                        best[k] = r
            self.chosen[kind] = best
            self.responses[kind] = count

    def detail(self, key):
        r = self.chosen["movie"].get(key)
        if r is None:
            return None
        b = r["body"]
        credits = b.get("credits")
        crew = credits.get("crew") if isinstance(credits, dict) else None
        crew = crew if isinstance(crew, list) else []
        directors = [m for m in crew if isinstance(m, dict) and m.get("job") == "Director"]
        first = directors[0] if directors else None
        out = {
            "fetch_id": r["fetch_id"],
            "popularity": _num(b.get("popularity"), "float"),
            "budget": _num(b.get("budget"), "float"),
            "revenue": _num(b.get("revenue"), "float"),
            "vote_count": _num(b.get("vote_count"), "int"),
            "vote_average": _num(b.get("vote_average"), "float"),
            "runtime": _num(b.get("runtime"), "int"),
            "missing_fields": [m for m in MEASURES if m not in b],
            "crew_size": len(crew),
            "directors": len(directors),
            "has_director": first is not None,
            "director_id": _num(first.get("id"), "int") if first else None,
            "director_name": _text(first.get("name")) if first else None,
            "language": language(b),
        }
        return out

    def person(self, key):
        r = self.chosen["person"].get(key)
        if r is None:
            return None
        b = r["body"]
        return {
            "fetch_id": r["fetch_id"],
            "name": _text(b.get("name")),
            "birthday": _text(b.get("birthday")),
            "has_birthday": "birthday" in b,
            "place_of_birth": _text(b.get("place_of_birth")),
            "has_place": "place_of_birth" in b,
            "birth_country": birth_country(_text(b.get("place_of_birth"))),
        }

    def _slots(self):
        by_date = {}
        for (d, page), r in self.chosen["listing"].items():
            by_date.setdefault(d, []).append((page, r))
        self.slots = []
        for d, pages in by_date.items():
            rank = 0
            for page, r in sorted(pages, key=lambda x: x[0]):
                results = r["body"].get("results")
                for pos, item in enumerate(results if isinstance(results, list) else []):
                    rank += 1
                    item = item if isinstance(item, dict) else {}
                    self.slots.append(
                        {
                            "run_date": d,
                            "page": page,
                            "pos": pos,
                            "rank": rank,
                            "movie_id": _num(item.get("id"), "int"),
                            "title": _text(item.get("title")),
                            "release_date": _text(item.get("release_date")),
                            "listing_rating": _num(item.get("vote_average"), "float"),
                        }
                    )

    def _check(self):
        for s in self.slots:
            d = self.detail((s["run_date"], s["movie_id"])) if s["movie_id"] is not None else None
            p = None
            if d and d["has_director"] and d["director_id"] is not None:
                p = self.person((s["run_date"], d["director_id"]))
            s["detail"], s["person"] = d, p
            s["release_year"] = release_year(s["release_date"])
            reasons = set()
            if s["movie_id"] is None:
                reasons.add("null_key")
            if s["movie_id"] is not None and d is None:
                reasons.add("bad_payload")
            if d and d["has_director"] and (p is None or not p["has_birthday"]):
                reasons.add("bad_payload")
            if d and not d["has_director"]:
                reasons.add("no_director")
            if s["release_year"] is None:
                reasons.add("bad_year")
            if d and d["missing_fields"]:
                reasons.add("missing_measure")
            bad = _long(s["title"])
            if d:
                bad |= (d["has_director"] and _long(d["director_name"])) or _long(d["language"])
                bad |= not _fits(d["runtime"]) or not _fits(d["vote_count"])
            if p:
                bad |= _long(p["birth_country"])
                bad |= p["has_birthday"] and p["birthday"] is not None and iso_date(p["birthday"]) is None
            if bad:
                reasons.add("bad_value")
            s["reasons"] = sorted(reasons)

    # Tables -----------------------------------------------------------------

    def decode_rows(self):
        return {
            (r["kind"], r["fetch_id"], r["run_date"], r["request_key"], r["status"], r["usable"], r["error"], r["late"],
             r["field_count"])
            for rows in self.decoded.values()
            for r in rows
        }

    def rejected(self):
        return {(s["run_date"], s["page"], s["pos"], s["movie_id"], tuple(s["reasons"])) for s in self.slots if s["reasons"]}

    def enriched(self):
        out = []
        for s in self.slots:
            if s["reasons"]:
                continue
            d, p = s["detail"], s["person"]
            out.append(
                {
                    **{k: s[k] for k in ("run_date", "page", "pos", "rank", "movie_id", "title", "release_year", "listing_rating")},
                    "popularity": d["popularity"], "budget": d["budget"], "revenue": d["revenue"],
                    "vote_count": d["vote_count"], "rating": d["vote_average"], "runtime": d["runtime"],
                    "language": d["language"], "director_id": d["director_id"], "director_name": d["director_name"],
                    "birth_date": iso_date(p["birthday"]), "birth_country": p["birth_country"],
                }
            )
        return out

    def _first(self, key_fn):
        best = {}
        for e in self.enriched():
            k = key_fn(e)
            if k not in best or e["rank"] < best[k]["rank"]:
                best[k] = e
        return best

    def dim_movie(self):
        return {
            (k[0], k[1], e["title"], e["release_year"], e["listing_rating"], e["runtime"], e["language"], e["budget"])
            for k, e in self._first(lambda e: (e["run_date"], e["movie_id"])).items()
        }

    def dim_director(self):
        return {
            (k[0], k[1], e["director_name"], e["birth_date"], e["birth_country"])
            for k, e in self._first(lambda e: (e["run_date"], e["director_id"])).items()
        }

    def fact(self):
        return {
            (e["movie_id"], e["director_id"], e["run_date"], e["rating"], e["vote_count"], e["popularity"], e["revenue"])
            for e in self._first(lambda e: (e["run_date"], e["movie_id"], e["director_id"])).values()
        }

    def unnest(self):
        return {
            (s["run_date"], s["page"], s["pos"], s["rank"], s["movie_id"], s["title"], s["release_date"], s["listing_rating"])
            for s in self.slots
        }

    def source_movie_details(self):
        out = set()
        for (d, m) in self.chosen["movie"]:
            x = self.detail((d, m))
            out.add((d, m, x["fetch_id"], *[x[k] for k in MEASURES], x["crew_size"], self.responses["movie"][(d, m)]))
        return out

    def source_people(self):
        out = set()
        for (d, k) in self.chosen["person"]:
            x = self.person((d, k))
            out.add((d, k, x["fetch_id"], x["name"], x["birthday"], x["has_birthday"], x["place_of_birth"], x["has_place"],
                     self.responses["person"][(d, k)]))
        return out
