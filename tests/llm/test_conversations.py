"""Conversation repair against a search over all edits and a plain application of them."""

import hashlib
import random
import re
from itertools import product

import pytest

from shoplake.llm import conversations as conv

VALID = re.compile(r"(s?(ua)+)?")
BLANK, LAST = re.compile(r"[\x20\x09-\x0D]*"), re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


def all_edits(roles, faults):
    """Cost and audit of the best edits, by trying every one with up to two inserts at each place."""
    best = None
    inserts = ["", "u", "a", "ua", "au"]

    def extend(i, out, cost, audit):
        nonlocal best
        for more in inserts if cost <= 12 else [""]:
            o, c, a = out + more, cost + 5 * len(more), audit + "I" * len(more)
            if best and c > best[0]:
                continue
            if i == len(roles):
                if VALID.fullmatch(o) and (not best or (c, a) < best):
                    best = (c, a)
                continue
            extend(i + 1, o, c + 2, a + "D")
            if faults[i] not in "bd":
                stays = 5 * (faults[i] == "t")
                extend(i + 1, o + roles[i], c + stays, a + "K")
                for role in "ua":
                    extend(i + 1, o + role, c + stays + 1, a + "R")

    extend(0, "", 0, "")
    return best


def test_edits_are_the_cheapest_and_first():
    for n in range(4):
        for roles, faults in product(product("sua?", repeat=n), product(" bt", repeat=n)):
            assert conv.cheapest_edits("".join(roles), "".join(faults)) == all_edits(roles, faults), (roles, faults)
    draw = random.Random(6)
    for _ in range(60):
        roles, faults = "".join(draw.choices("suuaa?", k=6)), "".join(draw.choices("   btd", k=6))
        assert conv.cheapest_edits(roles, faults) == all_edits(roles, faults), (roles, faults)


@pytest.mark.parametrize("roles", ["ua", "u", "a", "s", "su", "uaus", "?"])
def test_long_conversations_take_time_in_proportion(roles):
    n = 20_000
    cost, audit = conv.cheapest_edits(roles * (n // len(roles)), " " * (n // len(roles) * len(roles)))
    assert 0 <= cost <= 2 * n and len(audit) >= n // len(roles) * len(roles)


def plainly(rows):
    """The report of one conversation's rows (turn, role, text)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.md5((r[2] or "").encode()).hexdigest()))
    rows = [(t, r or "", x or "") for t, r, x in rows]
    faults, seen = "", set()
    for _, r, x in rows:
        faults += "b" if BLANK.fullmatch(x) else "d" if (r, x) in seen else "t" if LAST.search(x)[1] not in ".!?" else " "
        seen.add((r, x))
    turns = {t for t, _, _ in rows if t is not None}
    roles = "".join(r[:1] if r[:1] in ("s", "u", "a") else "?" for _, r, _ in rows)
    cost, audit = conv.cheapest_edits(roles, faults)
    lines, left = [], iter(rows)
    for edit in audit:
        due = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit == "I":
            lines.append(f"{due}:")
            continue
        _, r, x = next(left)
        if edit != "D":
            lines.append(f"{due if edit == 'R' else r}:{x}")
    illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports_match_a_plain_version(spark):
    draw = random.Random(9)
    texts = ["Yes.", "No!", "Why?", "Well", "", " \n", None, "é\n", "Sure. \t", "One. Two", " "]  # made up for this test
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts) if c % 2 else f"{draw.random()}.") for c in range(150) for _ in range(draw.randrange(12))]
    rows += [(500, i, ["user", "assistant"][i % 2], f"Line {i}.") for i in range(3000) if i % 97] + [(None, 1, "user", "Hm.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")  # conversations span batches
    try:
        found = conv.repair_report(table, spark.range(160).withColumnRenamed("id", "conv_id")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    groups = {i: [] for i in range(160)}
    for c, *row in rows:
        groups.setdefault(c, []).append(row)
    assert {r.conv_id: tuple(r)[1:] for r in found} == {c: plainly(g) for c, g in groups.items()}
    assert len(found) == len(groups)


def test_repaired_messages_alternate(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "user", "So?"), (2, 0, "user", " ")]  # made up for this test
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = conv.plan_repairs(table)
    assert {r.conv_id: r.audit for r in plans.collect()} == {1: "DKDR", 2: "D"}
    repaired = sorted(tuple(r) for r in conv.apply_repairs(table, plans).collect())
    assert VALID.fullmatch("".join(r[2][0] for r in repaired)) and {r[0] for r in repaired} == {1}
    assert conv.repair_report(table.where("false"), table.where("false")).count() == 0
