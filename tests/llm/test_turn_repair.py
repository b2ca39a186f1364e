"""Conversation repair against trying out all edits. All turns are made up for the test."""

import random
import re
from hashlib import sha256
from itertools import product

from sondeo.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest_edits(letters):
    """Try every edit of every turn with up to two insertions between them."""
    best = None
    for inserted in product(range(3), repeat=len(letters) + 1):
        for edits in product("DKR", repeat=len(letters)):
            if any(letter == "-" and edit != "D" for letter, edit in zip(letters, edits)):
                continue
            audit = "".join("I" * n + edit for n, edit in zip(inserted, [*edits, ""]))
            cost = 3 * sum(inserted) + sum({"D": 4, "K": 0, "R": 3}[edit] + 3 * (letter.isupper() and edit != "D")
                                           for letter, edit in zip(letters, edits))
            if best and (cost, audit) >= best:
                continue
            initials = "".join("?" * n + {"D": "", "K": letter.lower(), "R": "?"}[edit]
                               for n, edit, letter in zip(inserted, [*edits, "D"], [*letters, ""]))
            if any(re.fullmatch("(s?(ua)+)?", "".join(chosen)) for chosen in
                   product(*("ua" if initial == "?" else initial for initial in initials))):
                best = cost, audit
    return best


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(4)
    stretches = ["".join(rng.choices(turn_repair.LETTERS, k=k)) for k in (0, 1, 2, 3, 3, 3, 4) for _ in range(9)]
    rules = (("\ue000", "ua"), ("\ue001", "s\ue000"), ("\ue002", "-u"), ("\ue003", "\ue000\ue000"))
    for grammar in (turn_repair.Grammar(()), turn_repair.Grammar(rules)):
        for letters in ["uaua", "suau", *stretches]:
            assert grammar.edits(letters) == cheapest_edits(letters), letters


def test_rules_do_not_change_long_repairs():
    rng = random.Random(5)
    letters = "".join(rng.choices("uauaS-x", k=3000))
    rules = (("\ue000", "ua"), ("\ue001", "\ue000\ue000"), ("\ue002", "-\ue001"))
    assert turn_repair.Grammar(rules).edits(letters) == turn_repair.Grammar(()).edits(letters)


def repaired(spark, rows, ids=()):
    turns = spark.createDataFrame(rows, SCHEMA)
    conversations = spark.createDataFrame([(i,) for i in {row[0] for row in rows} | set(ids)], "conv_id long")
    return {row.conv_id: row for row in turn_repair.repair(turns.repartition(3), conversations).collect()}


def digest(*lines):
    return sha256("\n".join(lines).encode()).hexdigest()


def test_faults_edits_and_texts(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "Cut off"), (2, 4, "assistant", " \n"),
            (3, None, None, "Who?"), (3, 7, "user", None), (None, 1, "user", "Lost.")]
    rows += [(100 + i, turn, role, f"{i} {turn}.") for i in range(30) for turn, role in enumerate(["user", "assistant"] * 3)]
    got = repaired(spark, rows, ids=[4])
    assert len(got) == 35 and all(got[100 + i].audit == "KKKKKK" for i in range(30))
    assert got[1][1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi.", "assistant:Hello!"))
    assert got[2][1:] == (2, 1, 1, 1, 2, 11, "KDKD", digest("user:One.", "assistant:Cut off"))
    assert got[3][1:] == (0, 1, 0, 0, 1, 8, "DD", digest(""))
    assert got[None][1:] == (0, 0, 0, 0, 0, 3, "KI", digest("user:Lost.", "assistant:"))
    assert got[4][1:] == (0, 0, 0, 0, 0, 0, "", digest(""))


def test_repaired_turns_are_rows(spark):
    turns = spark.createDataFrame([(1, 1, "user", "A."), (1, 2, "tool", "B."), (2, 1, "assistant", "C.")], SCHEMA)
    audits = turn_repair.audits(turn_repair.summaries(turns))
    rows = turn_repair.repaired_turns(turns, audits).orderBy("conv_id", "place").collect()
    assert [tuple(row) for row in rows] == [
        (1, 1, "user", "A.", "K"), (1, 2, "assistant", "B.", "R"), (2, 1, "user", "", "I"), (2, 2, "assistant", "C.", "K")]


def test_no_turns_at_all(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair(empty, empty).collect() == []
