"""Repair of conversations: the cheapest edits that make messages alternate between user and assistant.

The edits are found from a few bits for each message, by depth-first
branch-and-bound. Texts are read once more to apply them, message by message,
so no task ever holds the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.words import extended, prepare
from shoplake.session import cut_lineage

#: What an edit costs, by its initial: delete, insert, keep, rerole. A truncated message that stays costs more.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED_COST = 5
FAULTS = ("blank", "duplicate", "truncated")

# Places in the order system? (user assistant)+, where anything may also be left out.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER_KEEP = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}


def _bounds(roles: str, faults: str) -> list[tuple[int, int]]:
    """What the messages from each place on cost at least, if a user or an assistant is due next.

    This ignores that one system message may open the conversation, and what a
    lone one would need.
    """
    found = [(0, COSTS["I"])]
    for role, fault in zip(reversed(roles), reversed(faults)):
        user, assistant = found[-1]
        if fault in "bd":
            due = [user + COSTS["D"], assistant + COSTS["D"]]
        else:
            stays = TRUNCATED_COST if fault == "t" else 0
            due = [min(user + COSTS["D"], assistant + stays + COSTS["K" if role == "u" else "R"]),
                   min(assistant + COSTS["D"], user + stays + COSTS["K" if role == "a" else "R"])]
        found.append((min(due[0], due[1] + COSTS["I"]), min(due[1], due[0] + COSTS["I"])))
    return found[::-1]


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; among equally cheap ones the first in ASCII order.

    `roles` holds s, u, a or another character for each message, `faults` b
    (blank), d (duplicate), t (truncated) or a space. Edits are tried in ASCII
    order, so of equally cheap ways to one place the first one found is the one
    to keep, and a later one is dropped unless it is cheaper. With the bounds on
    the rest, each place is left at most a few times, however long the
    conversation is.
    """
    n, bounds = len(roles), _bounds(roles, faults)
    best, answer = None, ""
    # First a quick dive along the least bounds, for a cost that all else must meet; then the full search.
    for dive in (True, False):
        reached = [[1 << 60] * 4 for _ in range(n + 1)]
        path: list[str] = []
        stack = [(0, _START, 0, 0, "")]
        while stack:
            at, place, cost, depth, edit = stack.pop()
            if cost >= reached[at][place]:
                continue
            if best is not None and cost + max(0, bounds[at][place == _USER] - (2 if place == _START else 0)) > best:
                continue
            reached[at][place] = cost
            del path[max(depth - 1, 0):]
            if edit:
                path.append(edit)
            if at == n and place in (_START, _ASSISTANT):
                if best is None or (cost, "".join(path)) < (best, answer):
                    best, answer = cost, "".join(path)
                if dive:
                    break
                continue
            ways = []
            if at < n:
                ways.append((at + 1, place, cost + COSTS["D"], depth + 1, "D"))
            ways.append((at, _ASSISTANT if place == _USER else _USER, cost + COSTS["I"], depth + 1, "I"))
            if at < n and faults[at] not in "bd":
                stays = cost + (TRUNCATED_COST if faults[at] == "t" else 0)
                if (kept := _AFTER_KEEP.get((place, roles[at]))) is not None:
                    ways.append((at + 1, kept, stays, depth + 1, "K"))
                ways.append((at + 1, _ASSISTANT if place == _USER else _USER, stays + COSTS["R"], depth + 1, "R"))
            if dive:
                ways.sort(key=lambda way: way[2] + bounds[way[0]][way[1] == _USER])
            stack += reversed(ways)
    return best, answer


_short_edits = lru_cache(1 << 16)(cheapest_edits)  # short conversations come in few forms


def _edits(roles: str, faults: str) -> tuple[int, str]:
    return (_short_edits if len(roles) <= 16 else cheapest_edits)(roles, faults)


def _in_order() -> list[Column]:
    """The order of a conversation's messages: by turn, those without one first, then by role and text."""
    return [F.col("_turn").asc_nulls_first(), F.col("_role"), F.col("_digest")]


def _messages(frame: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    said = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return frame.select(
        F.col(f"`{conversation}`").alias("_conversation"), F.col(f"`{turn}`").cast("long").alias("_turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("_role"), said.alias("_text"), F.md5(said.cast("binary")).alias("_digest"))


PLAN = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string"}


def plan_repairs(frame: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits that repair it.

    gaps counts turns missing between the first and the last one. A message is
    blank (nothing but white space), else a duplicate of an earlier one in role
    and text, else truncated (its last character but for white space is none of
    `.!?`), or has no fault. illegal counts neighbours whose roles can't follow
    each other. `audit` holds the initials of the edits in order: Keep, Delete
    (a must for blank ones and duplicates), Rerole to the user or the assistant,
    whoever is due, and Insert an empty message of whoever is due. `cost` is
    their total cost. Null roles and texts count as empty; messages without a
    conversation form one.
    """
    prepare(frame.sparkSession)
    last = F.substring(F.rtrim("_text", F.lit(" \t\n\v\f\r")), -1, 1)
    small = _messages(frame, conversation, turn, role, text).select(
        "_conversation", "_turn", "_role", "_digest", last.alias("_last")).repartition("_conversation")
    same = Window.partitionBy("_conversation", "_role", "_digest").orderBy(F.col("_turn").asc_nulls_first())
    whole = Window.partitionBy("_conversation").orderBy(*_in_order())
    fault = F.when(F.col("_last") == "", "b").when(F.row_number().over(same) > 1, "d").when(~F.col("_last").isin(".", "!", "?"), "t").otherwise(" ")
    initial = F.substring("_role", 1, 1)
    before = F.lag("_turn").over(whole)
    gap = F.when(before < F.col("_turn"), F.try_subtract("_turn", before) - 1)
    coded = small.select(
        "*", fault.alias("_fault"), (F.row_number().over(whole) == 1).alias("_first"), F.coalesce(gap, F.lit(0)).alias("_gap")
    ).sortWithinPartitions("_conversation", *_in_order()).select(
        F.col("_conversation").alias(conversation), "_fault", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("_role"), "_first", "_gap")
    schema = extended(coded, [conversation], PLAN)

    def report(roles: str, faults: str, gaps: int) -> tuple:
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles))
        return gaps, *(faults.count(x[0]) for x in FAULTS), illegal, *_edits(roles, faults)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of the conversation that a batch may have left open: its id and the pieces read so far.
        key, open_roles, open_faults, open_gaps = None, [], [], 0

        def made(keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([keys, *(pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 6 + [pa.string()]))], names=schema.names)

        for batch in batches:
            keys, faults, roles, first, gaps = batch.columns
            faults, roles, gaps = "".join(faults.to_pylist()), "".join(roles.to_pylist()), gaps.to_numpy()
            starts = [i for i, x in enumerate(first.to_pylist()) if x]
            cut = starts[0] if starts else len(faults)
            open_roles.append(roles[:cut])
            open_faults.append(faults[:cut])
            open_gaps += int(gaps[:cut].sum())
            if not starts:
                continue
            if key is not None:
                yield made(key, [report("".join(open_roles), "".join(open_faults), open_gaps)])
            done = [report(roles[a:b], faults[a:b], int(gaps[a:b].sum())) for a, b in pairwise(starts)]
            if done:
                yield made(keys.take(pa.array(starts[:-1])), done)
            key, a = keys.slice(starts[-1], 1), starts[-1]
            open_roles, open_faults, open_gaps = [roles[a:]], [faults[a:]], int(gaps[a:].sum())
        if key is not None:
            yield made(key, [report("".join(open_roles), "".join(open_faults), open_gaps)])

    return coded.mapInArrow(run, schema)


def apply_repairs(frame: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: conversation, place (from 0), role and text, with the messages of each in order.

    `plans` comes from `plan_repairs` over the same frame. Each plan is sorted
    in before its conversation's messages, which then pass by one at a time.
    """
    messages = _messages(frame, conversation, turn, role, text).withColumn("_audit", F.lit(None).cast("string"))
    told = plans.select(F.col(f"`{conversation}`").alias("_conversation"), F.col("audit").alias("_audit"))
    rows = told.unionByName(messages, allowMissingColumns=True).repartition("_conversation")
    rows = rows.sortWithinPartitions("_conversation", F.col("_audit").isNull(), *_in_order()).select(F.col("_conversation").alias(conversation), "_audit", "_role", "_text")
    schema = extended(rows, [conversation], {"place": "long", "role": "string", "text": "string"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, due = "", 0, 0, "user"
        for batch in batches:
            source, made = [], []

            def insert(i: int) -> None:
                nonlocal at, place, due
                while audit[at : at + 1] == "I":
                    source.append(i)
                    made.append((place, due, ""))
                    at, place, due = at + 1, place + 1, "assistant" if due == "user" else "user"

            _, audits, roles, texts = (c.to_pylist() for c in batch.columns)
            for i, (new, own, said) in enumerate(zip(audits, roles, texts)):
                if new is not None:
                    audit, at, place, due = new, 0, 0, "user"
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        own = due if edit == "R" else own
                        source.append(i)
                        made.append((place, own, said))
                        place, due = place + 1, "assistant" if own[0] == "u" else "user"
                insert(i)
            if made:
                keys = batch.column(0).take(pa.array(source))
                yield pa.RecordBatch.from_arrays([keys, *(pa.array(x, t) for x, t in zip(zip(*made), (pa.int64(), pa.string(), pa.string())))], names=schema.names)

    return rows.mapInArrow(run, schema)


def conversation_digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation, as lines of `role:text`.

    `repaired` must come straight from `apply_repairs`, whose rows are in order.
    """
    schema = extended(repaired, [conversation], {"repaired_sha256": "string"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        made = lambda keys, found: pa.RecordBatch.from_arrays([keys, pa.array(found, pa.string())], names=schema.names)
        for batch in batches:
            done, ended = [], []
            for i, (place, role, text) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                if place:
                    digest.update(f"\n{role}:{text}".encode())
                    continue
                if ended:
                    done.append(digest.hexdigest())
                elif key is not None:  # open since an earlier batch
                    yield made(key, [digest.hexdigest()])
                ended.append(i)
                digest = hashlib.sha256(f"{role}:{text}".encode())
            if ended:
                if done:
                    yield made(batch.column(0).take(pa.array(ended[:-1])), done)
                key = batch.column(0).slice(ended[-1], 1)
        if key is not None:
            yield made(key, [digest.hexdigest()])

    return repaired.mapInArrow(run, schema)


def repair_report(frame: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired messages for every conversation of `conversations`.

    Those without messages in `frame` need no edits and have the digest of an empty text.
    """
    plans = cut_lineage(plan_repairs(frame), "conversation-plans")
    digests = conversation_digests(apply_repairs(frame, plans))
    parts = plans.unionByName(digests, allowMissingColumns=True).unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    nothing = {**dict.fromkeys(PLAN, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return parts.groupBy("conv_id").agg(*(F.coalesce(F.max(c), F.lit(x)).cast(PLAN.get(c, "string")).alias(c) for c, x in nothing.items()))
