"""A plain-Python loader used as the expected answer in tests.

It follows the loading rules one row at a time with the standard ``json``
module and dictionaries: no Spark, no shared code with the library.  It is
only meant for the small sample folders.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq

KEYS = ("id", "title", "release_date", "popularity", "vote_average", "vote_count")
INT32 = (-(2**31), 2**31 - 1)


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v) -> bool:
    return (isinstance(v, (int, float))) and not isinstance(v, bool)


def as_int32(v):
    return v if is_int(v) and INT32[0] <= v <= INT32[1] else None


def json_kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def parse_object(body):
    if body is None:
        return None
    try:
        d = json.loads(body)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def sort_key(t):
    return tuple((x is not None, x if x is not None else 0) for x in t)


def real_day(text):
    if text is None:
        return None
    t = text.strip(" ")
    if len(t) != 10 or t[4] != "-" or t[7] != "-" or not (t[:4] + t[5:7] + t[8:]).isdigit():
        return None
    try:
        return date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


class BruteLoad:
    def __init__(self, data_dir: str):
        self.pages_raw = read_rows(f"{data_dir}/listing_pages.parquet")
        self.credits_raw = read_rows(f"{data_dir}/credit_responses.parquet")
        self._pages()
        self._credits()
        self._elements()
        self._dedup()
        self._allocate()
        self._snapshot()

    def _pages(self):
        seen = {}
        for r in self.pages_raw:
            seen.setdefault((r["poll_id"], r["page"]), r)
        self.pages = {}
        for key, r in seen.items():
            status = r["status"]
            doc = parse_object(r["body"]) if status == 200 else None
            if status is None:
                outcome = "no_response"
            elif status != 200:
                outcome = "http_error"
            elif doc is None:
                outcome = "bad_json"
            elif "results" not in doc:
                outcome = "no_results"
            else:
                outcome = "ok"
            results = doc["results"] if outcome == "ok" and isinstance(doc.get("results"), list) else []
            self.pages[key] = dict(row=r, outcome=outcome, results=results)
        self.polled_at = {}
        for (poll, _), p in self.pages.items():
            self.polled_at[poll] = p["row"]["polled_at"]

    def _credits(self):
        self.credits = {}
        for r in self.credits_raw:
            key = (r["poll_id"], r["movie_id"], r["occ"])
            if key in self.credits:
                continue
            doc = parse_object(r["body"]) if r["status"] == 200 else None
            ok = doc is not None
            entry = dict(status=r["status"], fetch_ok=ok, cast_state=None, crew_state=None, cast=[], crew=[])
            if ok:
                for lst in ("cast", "crew"):
                    if lst not in doc:
                        entry[f"{lst}_state"] = "absent"
                    elif isinstance(doc[lst], list):
                        entry[f"{lst}_state"] = "list"
                        entry[lst] = [m if isinstance(m, dict) else {} for m in doc[lst]]
                    else:
                        entry[f"{lst}_state"] = "null"
            self.credits[key] = entry

    def _elements(self):
        self.elements = []
        for (poll, page), p in sorted(self.pages.items()):
            if p["outcome"] != "ok":
                continue
            for pos, e in enumerate(p["results"]):
                e = e if isinstance(e, dict) else {}
                self.elements.append(dict(
                    poll_id=poll, page=page, pos=pos,
                    id=e.get("id") if is_int(e.get("id")) else None,
                    title=e.get("title") if isinstance(e.get("title"), str) else None,
                    release_date=e.get("release_date") if isinstance(e.get("release_date"), str) else None,
                    popularity=float(e["popularity"]) if is_num(e.get("popularity")) else None,
                    vote_average=float(e["vote_average"]) if is_num(e.get("vote_average")) else None,
                    vote_count=as_int32(e.get("vote_count")),
                    absent=[k for k in KEYS if k not in e],
                    raw=e,
                ))
        counter = defaultdict(int)
        for el in sorted(self.elements, key=lambda x: (x["poll_id"], x["page"], x["pos"])):
            if el["id"] is None:
                el["occ"] = None
            else:
                k = (el["poll_id"], el["id"])
                el["occ"] = counter[k]
                counter[k] += 1

    @staticmethod
    def cast_member(m):
        return dict(
            cast_id=as_int32(m.get("cast_id")),
            name=m.get("name") if isinstance(m.get("name"), str) else None,
            character=m.get("character") if isinstance(m.get("character"), str) else None,
            order=as_int32(m.get("order")),
            name_absent="name" not in m, character_absent="character" not in m, order_absent="order" not in m,
        )

    @staticmethod
    def crew_member(m):
        return dict(
            department=m.get("department") if isinstance(m.get("department"), str) else None,
            job=m.get("job") if isinstance(m.get("job"), str) else None,
            name=m.get("name") if isinstance(m.get("name"), str) else None,
            department_absent="department" not in m, job_absent="job" not in m, name_absent="name" not in m,
        )

    def members(self, key):
        c = self.credits.get(key)
        if c is None or not c["fetch_ok"]:
            return [], []
        return [self.cast_member(m) for m in c["cast"]], [self.crew_member(m) for m in c["crew"]]

    @staticmethod
    def bad_cast(members):
        return sum(1 for m in members if (m["name"] is None and not m["name_absent"])
                   or (m["character"] is None and not m["character_absent"]))

    @staticmethod
    def bad_crew(members):
        return sum(1 for m in members if any(m[f] is None and not m[f"{f}_absent"] for f in ("department", "job", "name")))

    def _dedup(self):
        self.listed = [e for e in self.elements if e["id"] is not None]
        sigs = {}
        for e in self.listed:
            key = (e["poll_id"], e["id"], e["occ"])
            cast, crew = self.members(key)
            e["fetch_ok"] = key in self.credits and self.credits[key]["fetch_ok"]
            e["cast_members"], e["crew_members"] = cast, crew
            e["cast_sig"] = sorted({(m["cast_id"], m["name"]) for m in cast}, key=sort_key)
            e["crew_sig"] = sorted({(m["department"], m["job"], m["name"]) for m in crew}, key=sort_key)
            sigs[key] = (e["cast_sig"], e["crew_sig"])
        for e in self.listed:
            if e["occ"] == 0:
                e["outcome"] = "base"
            else:
                base = sigs[(e["poll_id"], e["id"], 0)]
                e["outcome"] = "duplicate" if (e["cast_sig"], e["crew_sig"]) == base else "variant"

    def _allocate(self):
        self.new_ids = {}
        by_poll = defaultdict(list)
        for e in self.listed:
            by_poll[e["poll_id"]].append(e)
        idless_polls = {e["poll_id"] for e in self.elements if e["id"] is None}
        for poll, rows in by_poll.items():
            reserved = {e["id"] for e in rows}
            if poll in idless_polls:
                reserved.add(0)
            given = set()
            for e in sorted((e for e in rows if e["outcome"] == "variant"), key=lambda x: (x["id"], x["occ"])):
                new = e["id"] + 1_000_000
                while new in reserved or new in given:
                    new += 1
                given.add(new)
                self.new_ids[(poll, e["id"], e["occ"])] = (new, new > e["id"] + 1_000_000)

    def reason(self, e, kind):
        raw = e["raw"]
        if kind == "repeat":
            return "repeat_missing_id"
        for k in ("popularity", "vote_average"):
            if k in raw and raw[k] is not None and not is_num(raw[k]):
                return "bad_number"
        if "vote_count" in raw and raw["vote_count"] is not None and not is_int(raw["vote_count"]):
            return "bad_number"
        if e["release_date"] is not None and len(e["release_date"]) > 50:
            return "long_date"
        return None

    def _snapshot(self):
        bases = {(e["poll_id"], e["id"]): e for e in self.listed if e["occ"] == 0}
        cands = []
        for e in self.listed:
            if e["outcome"] == "base":
                cands.append(dict(e=e, kind="base", stored=e["id"], listed=e["id"], base=(e["page"], e["pos"]),
                                  reason=self.reason(e, None)))
            elif e["outcome"] == "variant":
                b = bases[(e["poll_id"], e["id"])]
                cands.append(dict(e=e, kind="variant", stored=self.new_ids[(e["poll_id"], e["id"], e["occ"])][0],
                                  listed=e["id"], base=(b["page"], b["pos"]), reason=self.reason(e, None)))
        first_idless = {}
        for e in self.elements:
            if e["id"] is None:
                first_idless.setdefault(e["poll_id"], (e["page"], e["pos"]))
        for e in self.elements:
            if e["id"] is None:
                first = first_idless[e["poll_id"]] == (e["page"], e["pos"])
                e2 = dict(e, occ=0, fetch_ok=False, cast_members=[], crew_members=[])
                cands.append(dict(e=e2, kind="base", stored=0 if first else None, listed=None,
                                  base=(e["page"], e["pos"]), reason=self.reason(e, None if first else "repeat")))
        self.candidates = cands
        self.movies, self.cast, self.crew, self.counts = [], [], [], []
        self.list_rejects = []
        by_poll = defaultdict(list)
        for c in cands:
            if c["reason"] is None:
                by_poll[c["e"]["poll_id"]].append(c)
        for poll, rows in by_poll.items():
            rows.sort(key=lambda c: (c["base"], c["e"]["occ"]))
            n_cast = n_crew = 0
            for c in rows:
                e = c["e"]
                base = c["kind"] == "base"

                def val(k, default):
                    if base and k in e["absent"]:
                        return default
                    return e[k]

                title = e["title"]
                self.movies.append(dict(
                    poll_id=poll, id=c["stored"], title="" if not title else title[:255],
                    release_date=val("release_date", ""), popularity=val("popularity", 0.0),
                    vote_average=val("vote_average", 0.0), vote_count=val("vote_count", 0),
                ))
                cast_ref = e["fetch_ok"] and self.bad_cast(e["cast_members"]) > 0
                crew_ref = e["fetch_ok"] and self.bad_crew(e["crew_members"]) > 0
                cast_rows = crew_rows = 0
                if e["fetch_ok"] and not cast_ref:
                    for m in e["cast_members"]:
                        n_cast += 1
                        cast_rows += 1
                        self.cast.append(dict(
                            poll_id=poll, id=n_cast, movie_id=c["stored"], cast_id=m["cast_id"],
                            name="" if m["name_absent"] else m["name"][:255],
                            character="" if m["character_absent"] else m["character"][:255],
                            order=0 if m["order_absent"] else m["order"],
                        ))
                if e["fetch_ok"] and not crew_ref:
                    for m in e["crew_members"]:
                        n_crew += 1
                        crew_rows += 1
                        self.crew.append(dict(
                            poll_id=poll, id=n_crew, movie_id=c["stored"],
                            department="" if m["department_absent"] else m["department"][:100],
                            job="" if m["job_absent"] else m["job"][:100],
                            name="" if m["name_absent"] else m["name"][:255],
                        ))
                self.counts.append(dict(poll_id=poll, movie_id=c["stored"], kind=c["kind"], cast_rows=cast_rows,
                                        crew_rows=crew_rows, cast_refused=cast_ref, crew_refused=crew_ref))
                if cast_ref:
                    self.list_rejects.append((poll, "cast_list", c["listed"], e["occ"]))
                if crew_ref:
                    self.list_rejects.append((poll, "crew_list", c["listed"], e["occ"]))

    # Views shaped like the query outputs.

    def response_filter(self):
        return [(k[0], k[1], p["row"]["status"], p["outcome"], len(p["results"]) if p["outcome"] == "ok" else 0)
                for k, p in self.pages.items()]

    def flatten_listing(self):
        return [(e["poll_id"], e["page"], e["pos"], e["occ"], e["id"], e["title"], e["release_date"],
                 e["popularity"], e["vote_average"], e["vote_count"], e["absent"]) for e in self.elements]

    def parse_credits(self):
        return [(k[0], k[1], k[2], c["status"], c["fetch_ok"], c["cast_state"], c["crew_state"],
                 len(c["cast"]), len(c["crew"])) for k, c in self.credits.items()]

    def dedup_by_credits(self):
        return [(e["poll_id"], e["id"], e["occ"], e["page"], e["pos"], e["outcome"]) for e in self.listed]

    def allocate_ids(self):
        return [(k[0], k[1], k[2], v[0], v[1]) for k, v in self.new_ids.items()]

    def reject_bad_movies(self):
        return [(c["e"]["poll_id"], c["e"]["page"], c["e"]["pos"], c["listed"],
                 c["e"]["occ"] if c["listed"] is not None else None, c["reason"])
                for c in self.candidates if c["reason"] is not None]

    def snapshot_movies(self):
        return [tuple(m.values()) for m in self.movies]

    def snapshot_cast(self):
        return [tuple(m.values()) for m in self.cast]

    def snapshot_crew(self):
        return [tuple(m.values()) for m in self.crew]

    def load_counts(self):
        return [tuple(m.values()) for m in self.counts]

    def dedup_counts(self):
        out = defaultdict(lambda: [0, 0, 0, 0, 0])
        for e in self.listed:
            o = out[e["poll_id"]]
            o[0] += 1
            o[{"base": 1, "duplicate": 2, "variant": 3}[e["outcome"]]] += 1
        for k, v in self.new_ids.items():
            out[k[0]][4] += int(v[1])
        return [(p, *v) for p, v in out.items()]

    def reject_bad_credit_lists(self):
        rows = []
        for k, c in self.credits.items():
            if not c["fetch_ok"]:
                continue
            cast = [self.cast_member(m) for m in c["cast"]]
            crew = [self.crew_member(m) for m in c["crew"]]
            if self.bad_cast(cast):
                rows.append((*k, "cast", len(cast), self.bad_cast(cast)))
            if self.bad_crew(crew):
                rows.append((*k, "crew", len(crew), self.bad_crew(crew)))
        return rows

    def summaries(self):
        polls = {k[0] for k in self.pages}
        rows = []
        for poll in polls:
            listed = [e for e in self.listed if e["poll_id"] == poll]
            counts = [c for c in self.counts if c["poll_id"] == poll]
            has_c = [c["cast_rows"] > 0 for c in counts]
            has_r = [c["crew_rows"] > 0 for c in counts]
            rows.append((
                poll, len(listed),
                sum(e["outcome"] == "duplicate" for e in listed),
                sum(e["outcome"] == "variant" for e in listed),
                len(counts), sum(c["cast_rows"] for c in counts), sum(c["crew_rows"] for c in counts),
                sum(1 for c in self.candidates if c["reason"] is not None and c["e"]["poll_id"] == poll),
                sum(1 for r in self.list_rejects if r[0] == poll),
                sum(a and b for a, b in zip(has_c, has_r)),
                sum(a and not b for a, b in zip(has_c, has_r)),
                sum(b and not a for a, b in zip(has_c, has_r)),
                sum(not a and not b for a, b in zip(has_c, has_r)),
            ))
        return rows

    def newest_poll(self):
        return max(self.polled_at, key=lambda p: (self.polled_at[p], p))
