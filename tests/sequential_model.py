"""A plain, one-request-at-a-time model of the service, used to check the Spark jobs.

It walks requests in (ts, request_id) order, exactly as a single-threaded server would,
keeping users, recommendations and deletions in dictionaries.
"""

from __future__ import annotations

import json
import re

UUID = re.compile(r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$")
TRANSITIONS = {("pending", "view"): "viewed", ("pending", "expire"): "expired",
               ("viewed", "accept"): "accepted", ("viewed", "reject"): "rejected",
               ("viewed", "expire"): "expired", ("rejected", "accept"): "accepted",
               ("rejected", "expire"): "expired"}
STATUSES = {"pending", "viewed", "rejected", "accepted", "expired"}
TERMINAL = {"accepted", "expired"}
EVENTS = {"view", "accept", "reject", "expire"}


def _obj(body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def decode_command(body):
    o = _obj(body)
    if o is None:
        return False, None, None
    rec, ev = o.get("recommendationId"), o.get("event")
    if isinstance(rec, str) and UUID.match(rec) and isinstance(ev, str):
        return True, rec.lower(), ev
    return False, None, None


def decode_signup(body):
    o = _obj(body)
    if o is None:
        return False, None
    vals = [o.get(k) for k in ("userName", "email", "password")]
    if all(isinstance(v, str) for v in vals):
        return True, vals[1]
    return False, None


def decode_proposal(body):
    o = _obj(body)
    if o is None:
        return False
    f, m = o.get("fromUserId"), o.get("mushroomId")
    note_ok = ("note" not in o) or o["note"] is None or isinstance(o["note"], str)
    return isinstance(f, str) and bool(UUID.match(f)) and isinstance(m, str) and bool(UUID.match(m)) and note_ok


def dedupe(rows):
    seen, out = set(), []
    for r in rows:
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append(r)
    return out


def replay_commands(commands, recs, users):
    """commands: dicts with request_id, ts, actor_id, body. Returns {request_id: (rec, outcome, status_after)}."""
    state = {r["id"]: dict(r) for r in recs}
    known = {u["id"] for u in users}
    out = {}
    for c in sorted(dedupe(commands), key=lambda r: (r["ts"], r["request_id"])):
        out[c["request_id"]] = _one_command(c, state, known, set())
    return out, state


def _one_command(c, state, known, deleted):
    valid, rec_id, event = decode_command(c["body"])
    actor = c["actor_id"]
    rec = state.get(rec_id) if valid else None
    cur = rec["status"] if rec is not None else None
    if actor is None:
        return rec_id, "unauthenticated", cur if valid else None
    if not valid:
        return None, "bad_request", None
    if rec is None:
        return rec_id, "not_found", None
    if cur not in STATUSES:
        return rec_id, "invalid_status", cur
    if cur in TERMINAL:
        return rec_id, "terminal", cur
    if event not in EVENTS:
        return rec_id, "invalid_event", cur
    nxt = TRANSITIONS.get((cur, event))
    if nxt is None:
        return rec_id, "invalid_transition", cur
    if actor == rec["from_user_id"]:
        return rec_id, "self_recommendation", cur
    if actor not in known or actor in deleted:
        return rec_id, "unknown_actor", cur
    rec["status"] = nxt
    rec["to_user_id"] = actor
    return rec_id, "applied", nxt


def replay_all(signups, deletions, proposals, commands, users, recs):
    """The whole interleaved log. Returns {(log_name, request_id): outcome} and final tables."""
    reqs = []
    for name, rows in (("signups", signups), ("deletions", deletions), ("proposals", proposals),
                       ("commands", commands)):
        for r in dedupe(rows):
            reqs.append((r["ts"], r["request_id"], name, r))
    reqs.sort(key=lambda t: (t[0], t[1]))
    user_by_id = {u["id"]: dict(u) for u in users}
    emails = {u["email"] for u in users}
    state = {r["id"]: dict(r) for r in recs}
    deleted = set()
    new_recs = {}
    out = {}
    for _, rid, name, r in reqs:
        if name == "signups":
            ok, email = decode_signup(r["body"])
            if not ok:
                out[(name, rid)] = "bad_request"
            elif email in emails:
                out[(name, rid)] = "duplicate_email"
            else:
                emails.add(email)
                out[(name, rid)] = "inserted"
        elif name == "deletions":
            uid = r["user_id"]
            if uid is None or not UUID.match(uid):
                out[(name, rid)] = "bad_request"
                continue
            uid = uid.lower()
            if uid in user_by_id and uid not in deleted:
                deleted.add(uid)
                emails.discard(user_by_id[uid]["email"])
                out[(name, rid)] = "deleted"
                for k in [k for k, v in state.items() if v["from_user_id"] == uid or v["to_user_id"] == uid]:
                    del state[k]
            else:
                out[(name, rid)] = "no_such_user"
        elif name == "proposals":
            actor = r["actor_id"]
            if actor is None:
                out[(name, rid)] = "unauthenticated"
            elif not decode_proposal(r["body"]):
                out[(name, rid)] = "bad_request"
            elif actor not in user_by_id or actor in deleted:
                out[(name, rid)] = "unknown_actor"
            else:
                out[(name, rid)] = "created"
                new_recs[rid] = actor
        else:
            out[(name, rid)] = _one_command(r, state, set(user_by_id), deleted)[1]
    return out, state, deleted
