"""Cheapest repairs against a search through all edits. All chat turns are made up."""

import heapq
import random
import re

from logloom.llm.conversation_repair import cheapest_edits, repair_conversations


def plain_report(turns):
    """Report and repaired turns of one conversation: ``turns`` are (turn, role, text) in order.

    Edits are tried in order of cost, then of their letters, so the first sound result is the best.
    """
    seen, faults = set(), []
    for _, role, text in turns:
        ends = re.search(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z", text)
        faults.append("blank" if not ends else "duplicate" if (role, text) in seen
                      else "truncated" if ends[1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, place, roles, out = heapq.heappop(queue)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (place, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((place, roles[-1:]))
        edits = [(5, "I", 0, name, "") for name in ("user", "assistant")]
        if place < len(turns):
            _, role, text = turns[place]
            edits.append((2, "D", 1, None, None))
            if faults[place] not in ("blank", "duplicate"):
                extra = 5 if faults[place] == "truncated" else 0
                edits.append((extra, "K", 1, role, text))
                edits += [(extra + 1, "R", 1, name, text) for name in ("user", "assistant")]
        for more, letter, step, role, text in edits:
            if role != "":
                heapq.heappush(queue, (cost + more, audit + letter, place + step, roles + (role or "")[:1],
                                       out if role is None else (*out, (role, text))))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    initials = [role[:1] for _, role, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit), list(out)


def test_repairs_equal_search_through_all_edits(spark):
    rng = random.Random(3)
    conversations = {}
    for conv_id in range(150):
        numbers = sorted(rng.sample(range(30), rng.randrange(12)))
        conversations[conv_id] = [
            (number, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
             rng.choice(["Yes.", "No", " \n", "Why?\t", f"Text {number}!", f"Text {number}."])) for number in numbers]
    rows = [(conv_id, *turn, 1) for conv_id, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    repaired, reports = repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(5))
    texts = {}
    for row in repaired.collect():
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    found = {row.conv_id: tuple(row)[1:] for row in reports.collect()}
    assert found.keys() == {conv_id for conv_id, turns in conversations.items() if turns}
    for conv_id, report in found.items():
        assert (report, texts.get(conv_id, [])) == plain_report(conversations[conv_id])


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 4, None, "What?"), (1, 4, None, "What?"), (1, 9, "assistant", None),
            (None, 1, "user", "Left out."), (2, None, None, None)]
    schema = "conv_id long, turn long, role string, text string"
    repaired, reports = repair_conversations(spark.createDataFrame(rows, schema))
    assert {row.conv_id: tuple(row)[1:] for row in reports.collect()} == {
        1: (4, 1, 1, 0, 3, 5, "KRDD"), 2: (0, 1, 0, 0, 0, 2, "D")}
    assert sorted(map(tuple, repaired.collect())) == [(1, "assistant", "What?", "R"), (1, "user", "Hi.", "K")]
    repaired, reports = repair_conversations(spark.createDataFrame([], schema))
    assert repaired.count() == reports.count() == 0


def test_long_conversation():
    """A hundred thousand turns: the checkpoints leave the result as it is."""
    sound = bytes([1, 2]) * 50_000
    assert cheapest_edits(sound) == (0, "K" * 100_000)
    assert cheapest_edits(b"\x00" + sound[:-1]) == (2, "K" * 99_999 + "D")
