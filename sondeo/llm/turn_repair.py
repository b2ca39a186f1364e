"""Repair of conversations whose turns are out of order, blank, repeated or cut off.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted, or inserted without
text, each at a cost; blank and repeated turns must go. The cheapest edits are found by
dynamic programming over four states, the kinds of turn that may come last. What a
stretch of turns does to the states is a transfer matrix: from each state to each state
the least cost and the edits that reach it. Matrices of neighbouring stretches multiply
with sums in place of products and minima in place of sums.

Most conversations look alike once each turn is reduced to a letter for its role and fault.
Equal stretches are therefore worked out once: frequent neighbouring letters become a
new letter, again and again (Re-Pair), and each such rule gets its matrix from the matrices of
its two letters. The edits are kept as ropes, pairs of the parts' edits, so rules share them.
A conversation's own edits follow from its few remaining letters.

Turns are ordered by number, null first, then by role and a digest of the text. Null roles
and texts count as a blank. Role and text are compared as they are, whatever the turn's number.
No conversation is held in memory as a whole: its texts pass through one task in order.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sondeo.session import materialize, ship_package

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")

# Last turn so far: none, system, user, assistant. A conversation may end with none or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
# States that a turn may follow and the state it leads to, by the initial of its role.
MOVES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The turn without text, or with another role, that fits after each state.
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# Letters of turns: initial of the role, in capitals if the text is cut off; x for other roles; - must go.
MUST_GO = "-"
LETTERS = "suaxSUAX" + MUST_GO
# Rules get letters from the private use area, in rounds of pairs that share no letter.
FIRST_RULE = 0xE000
# Rounds double the longest stretch that a rule stands for. What no rule covers is worked out letter by letter.
ROUNDS = 8
PAIRS_PER_ROUND = 100
LEAST_USES = 2


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, place, initial, fault`` of every turn; texts stay behind.

    ``fault`` is the first of ``blank``, ``duplicate`` and ``truncated`` that applies, else null.
    """
    role, text = _cell("role"), _cell("text")
    stripped = F.rtrim(text, F.lit(WHITE_SPACE))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), _digest(role, text).alias("digest"), (stripped == "").alias("blank"),
        F.right(stripped, F.lit(1)).isin(*SENTENCE_ENDS).alias("ended"))
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]
    # one shuffle by conversation serves both windows
    rows = rows.repartition("conv_id").withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
    seen = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "blank").when(seen, "duplicate").when(~F.col("ended"), "truncated")
    return rows.select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))


def _cell(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(" "))


def _digest(role: Column, text: Column) -> Column:
    return F.md5(F.concat_ws(":", F.length(role), role, text))


def letter() -> Column:
    """The letter of a turn from its ``initial`` and ``fault``."""
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    return F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)


def summaries(turns: DataFrame) -> DataFrame:
    """Per conversation: counts of faults, gaps in the turn numbers, illegal neighbours and its ``letters``."""
    rows = numbered_turns(turns).withColumn("letter", letter())
    listed = rows.groupBy("conv_id").agg(
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        (F.max("turn") - F.min("turn") + 1).alias("span"),
        F.array_sort(F.collect_list(F.struct("place", "turn", "letter", "initial"))).alias("turns"))
    numbers = F.array_distinct(F.filter(F.transform("turns", lambda turn: turn["turn"]), lambda number: number.isNotNull()))
    initials = F.transform("turns", lambda turn: turn["initial"])
    legal = F.transform(initials, lambda initial, i: F.concat(F.get(initials, i - 1), initial).isin("su", "ua", "au"))
    return listed.select(
        "conv_id", F.coalesce(F.col("span") - F.size(numbers), F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(legal, lambda fine: ~fine)).cast("long").alias("illegal"),
        F.array_join(F.transform("turns", lambda turn: turn["letter"]), "").alias("letters"))


def frequent_pairs(sequences: DataFrame) -> list[tuple[str, str]]:
    """Rules ``(letter, pair)`` in the order in which they apply to ``letters``, by Re-Pair.

    ``sequences`` has distinct ``letters`` and in ``uses`` how many conversations have them. Each round
    counts all neighbouring letters and replaces the most frequent ones. Pairs that
    share a letter wait for the next round, so their order within a round doesn't matter.
    """
    rules: list[tuple[str, str]] = []
    for _ in range(ROUNDS):
        each = F.split("letters", "")
        pairs = sequences.select("uses", F.explode(F.transform(
            each, lambda letter, i: F.concat(letter, F.get(each, i + 1)))).alias("pair")).where(F.length("pair") == 2)
        counted = pairs.groupBy("pair").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= LEAST_USES)
        chosen: list[str] = []
        for pair, _ in counted.orderBy(F.desc("uses"), "pair").limit(PAIRS_PER_ROUND).collect():
            if not set(pair) & set("".join(chosen)):
                chosen.append(pair)
        if not chosen:
            break
        fresh = [(chr(FIRST_RULE + len(rules) + i), pair) for i, pair in enumerate(chosen)]
        rules += fresh
        letters = F.col("letters")
        for name, pair in fresh:
            letters = F.replace(letters, F.lit(pair), F.lit(name))
        sequences = materialize(sequences.select(letters.alias("letters"), "uses"), "turn-letters")
    return rules


def read_rope(rope) -> str:
    """The edits of a rope: a string, or a pair of ropes."""
    parts, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            waiting += [part[1], part[0]]
    return "".join(parts)


def better(one, other):
    """The cheaper of two cells ``(cost, rope)``, of equals the one whose edits come first in ASCII.

    Equally cheap edits of the same turns between the same states never begin with one another,
    so the choice stays right whatever follows.
    """
    if one is None or other is None:
        return one or other
    if one[0] != other[0]:
        return min(one, other, key=lambda cell: cell[0])
    return one if one[1] is other[1] or read_rope(one[1]) <= read_rope(other[1]) else other


def product(first: list, second: list) -> list:
    """The matrix of two stretches in a row; a cell is ``(cost, rope)`` or None."""
    cells = [[None] * 4 for _ in range(4)]
    for before, row in enumerate(first):
        for between, one in enumerate(row):
            for after, other in enumerate(second[between]) if one else ():
                if other:
                    rope = (one[1], other[1]) if one[1] and other[1] else one[1] or other[1]
                    cells[before][after] = better(cells[before][after], (one[0] + other[0], rope))
    return cells


def insertions() -> list:
    """The matrix of inserting as many turns as it takes, but no turn twice."""
    cells = [[None] * 4 for _ in range(4)]
    for before in range(4):
        after, cell = before, (0, "")
        while cells[before][after] is None:
            cells[before][after] = cell
            after, cell = NEXT[after], (cell[0] + COSTS[INSERT], cell[1] + INSERT)
    return cells


def turn_matrix(letter: str) -> list:
    """The matrix of one turn and of what is inserted before it."""
    cells = [[None] * 4 for _ in range(4)]
    extra = TRUNCATED_COST if letter.isupper() else 0
    for before in range(4):
        cells[before][before] = (COSTS[DELETE], DELETE)
        if letter != MUST_GO:
            changed = (COSTS[REROLE] + extra, REROLE)
            cells[before][NEXT[before]] = better(cells[before][NEXT[before]], changed)
            kept = MOVES.get(letter.lower(), {}).get(before)
            if kept is not None:
                cells[before][kept] = better(cells[before][kept], (COSTS[KEEP] + extra, KEEP))
    return product(insertions(), cells)


class Grammar:
    """Matrices of all letters and rules, each rule's from those of its pair."""

    def __init__(self, rules: tuple):
        self.rules = rules
        self.matrices = {letter: turn_matrix(letter) for letter in LETTERS}
        for name, pair in rules:
            self.matrices[name] = product(*map(self.matrices.__getitem__, pair))
        self.edits = lru_cache(maxsize=100_000)(self._edits)

    def _edits(self, letters: str) -> tuple[int, str]:
        """Cost and edits of a whole conversation from the letters of its turns."""
        for name, pair in self.rules:
            letters = letters.replace(pair, name)
        matrices = [self.matrices[letter] for letter in letters] + [insertions()]
        while len(matrices) > 1:  # neighbours first, so ropes stay shallow
            matrices = [product(*matrices[i:i + 2]) if i + 1 < len(matrices) else matrices[i] for i in range(0, len(matrices), 2)]
        cost, rope = better(*(matrices[0][START][end] for end in ENDS))
        return cost, read_rope(rope)


def audits(conversations: DataFrame) -> DataFrame:
    """Replace ``letters`` by ``cost`` and ``audit``, the initials of the cheapest edits in order."""
    ship_package(conversations.sparkSession)
    sequences = materialize(conversations.groupBy("letters").agg(F.count("*").alias("uses")), "turn-letters")
    rules = tuple(frequent_pairs(sequences))
    names = [name for name in conversations.columns if name != "letters"]

    @F.arrow_udf("struct<cost:bigint,audit:string>")
    def edits(batch: pa.Array) -> pa.Array:
        grammar = _grammar(rules)
        costs, texts = zip(*(grammar.edits(letters) for letters in batch.to_pylist())) if len(batch) else ((), ())
        return pa.StructArray.from_arrays([pa.array(costs, pa.int64()), pa.array(texts, pa.string())], ["cost", "audit"])

    found = conversations.select(*names, edits.asNondeterministic()(F.col("letters")).alias("edits"))
    return found.select(*names, "edits.*")


@lru_cache(maxsize=2)
def _grammar(rules: tuple) -> Grammar:
    return Grammar(rules)


def _in_order(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """Each conversation's audit and then its turns, sorted within one partition."""
    role, text = _cell("role"), _cell("text")
    heads = audited.select("conv_id", F.lit(True).alias("head"), F.lit(None).cast("long").alias("turn"),
                           F.lit("").alias("role"), F.lit("").alias("digest"), F.col("audit").alias("text"))
    rows = turns.select("conv_id", F.lit(False).alias("head"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        _digest(role, text).alias("digest"), text.alias("text"))
    return heads.union(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("head"), F.col("turn").asc_nulls_first(), "role", "digest")


def _edited(batches):
    """Apply each conversation's edits to its turns: ``conv_id, role, text, edit, ends`` for every turn that stays.

    ``ends`` marks a last row without a turn, which every conversation has.
    """
    state = {"conv_id": None, "audit": None, "at": 0, "last": START}

    def inserted(out):
        while state["audit"][state["at"]:state["at"] + 1] == INSERT:
            state["at"] += 1
            state["last"] = NEXT[state["last"]]
            out.append((state["conv_id"], ROLES[state["last"]], "", INSERT, False))

    def finished(out):
        if state["audit"] is not None:
            inserted(out)
            out.append((state["conv_id"], None, None, None, True))

    for batch in batches:
        out: list[tuple] = []
        for conv_id, head, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "head", "role", "text"))):
            if head:
                finished(out)
                state.update(conv_id=conv_id, audit=text, at=0, last=START)
                continue
            inserted(out)
            edit = state["audit"][state["at"]]
            state["at"] += 1
            if edit == DELETE:
                continue
            state["last"] = MOVES[role[:1]][state["last"]] if edit == KEEP else NEXT[state["last"]]
            out.append((conv_id, role if edit == KEEP else ROLES[state["last"]], text, edit, False))
        yield out
    out = []
    finished(out)
    yield out


def repaired_turns(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, edit`` of the repaired conversations, given ``audits`` of the same turns."""
    ship_package(turns.sparkSession)
    name, kind = _id_types(turns)

    def repaired(batches):
        place = 0
        for rows in _edited(batches):
            columns = [[] for _ in range(5)]
            for conv_id, role, text, edit, ends in rows:
                place = 0 if ends else place + 1
                if not ends:
                    for column, value in zip(columns, (conv_id, place, role, text, edit)):
                        column.append(value)
            kinds = [kind, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["conv_id", "place", "role", "text", "edit"])

    return _in_order(turns, audited).mapInArrow(repaired, f"conv_id {name}, place bigint, role string, text string, edit string")


def repaired_digests(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: digest of the repaired turns as lines ``role:text``."""
    ship_package(turns.sparkSession)
    name, kind = _id_types(turns)

    def digests(batches):
        digest, line_end = sha256(), ""
        for rows in _edited(batches):
            ids, values = [], []
            for conv_id, role, text, _, ends in rows:
                if ends:
                    ids.append(conv_id)
                    values.append(digest.hexdigest())
                    digest, line_end = sha256(), ""
                else:
                    digest.update(f"{line_end}{role}:{text}".encode())
                    line_end = "\n"
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(values, pa.string())], ["conv_id", "repaired_sha256"])

    return _in_order(turns, audited).mapInArrow(digests, f"conv_id {name}, repaired_sha256 string")


def _id_types(turns: DataFrame):
    kind = turns.schema["conv_id"].dataType
    return kind.simpleString(), to_arrow_type(kind)


def repair(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the result for every id in ``conversations``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A conversation without
    turns has no faults and no edits, and the digest of an empty text.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    audited = materialize(audits(summaries(turns)), "audits")
    digests = repaired_digests(turns, audited.select("conv_id", "audit"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = conversations.select("conv_id").distinct()
    found = ids.alias("c").join(audited.alias("a"), F.expr("c.conv_id <=> a.conv_id"), "left").join(
        digests.alias("d"), F.expr("c.conv_id <=> d.conv_id"), "left")
    return found.select("c.conv_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"))
