"""Replies find what they quote. The messages are made up for the test."""

from geomarts.llm import threads


def test_nested_quotations(spark):
    rows = [
        (1, "Shall we meet on Friday?\nI could book the room."),
        (2, "> Shall we meet on Friday?\n> I could book the room.\nYes, please book it."),
        (3, ">> Shall we meet on Friday?\n>> I could book the room.\n> Yes, please book it.\n\nDone."),
        (4, "> > Yes, please book it.\n> done\nThanks!"),
        (5, "> I could   BOOK the room\nWhich one?"),
        (6, "> never written by anyone here\nHello"),
        (7, None),
        (8, ""),
        (None, "> Done.\nlost"),
        (9, "Done."),
        (9, "Done."),
    ]
    out = threads.link_quotations(spark.createDataFrame([(*r, 0) for r in rows], "message_id long, text string, depth int")).collect()
    got = {r["message_id"]: tuple(r)[1:] for r in out}
    assert len(out) == len(rows)
    assert got[1] == (1, None, 0, rows[0][1])
    assert got[2] == (1, 1, 1, "Yes, please book it.")
    assert got[3] == (1, 2, 2, "Done.")
    assert got[4] == (1, 3, 3, "Thanks!")
    assert got[5] == (1, 1, 1, "Which one?")
    assert got[6] == (6, None, 0, "Hello")
    assert got[7] == (7, None, 0, None) and got[8] == (8, None, 0, "")
    assert got[None] == (None, None, None, "lost") and got[9] == (9, None, 0, "Done.")


def test_deeper_quotations_tell_parents_apart(spark):
    rows = [
        (1, "Shall I book the room?"),
        (2, "> Shall I book the room?\nYes, please."),
        (3, "Shall I order some cake?"),
        (4, "> Shall I order some cake?\nYes, please."),
        (5, ">> Shall I order some cake?\n> Yes, please.\nOrdered."),
        (6, ">> Shall I book the room?\n> An answer that was lost\nBooked."),
        (7, ">>> Shall I order some cake?\n>> Yes, please.\n> An edited answer\nGreat."),
        (8, ">> Shall I order some cake?\nNo first level here."),
    ]
    out = threads.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: (r["conversation_id"], r["parent_id"]) for r in out} == {
        1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (3, 4), 6: (1, 1), 7: (3, 4), 8: (3, 3)
    }


def test_short_lines_name_a_parent_only_if_one_message_has_them(spark):
    rows = [
        (1, "Shall we order cake?\nYes, please.\nOr rather two of them?"),
        (2, "> Yes, please.\nOrdered."),
        (3, "Something else entirely.\nYes, please."),
        (4, "> Yes, please.\nWhich of the two?"),
        (5, "> Or rather two of them?\n> Yes, please.\nTwo."),
    ]
    out = threads.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in out} == {1: None, 2: 1, 3: None, 4: None, 5: 1}


def test_very_many_signs(spark):
    """Runs of signs, with and without blanks, and a message of many levels."""
    rows = [
        (1, "Who wrote all these signs?"),
        (2, ">" * 100_000 + " Who wrote all these signs?\nNot me."),
        (3, "> \t" * 50_000 + "\nnothing quoted"),
        (4, "\n".join(">" * n + f" line number {n} of many" for n in range(300, 0, -1)) + "\nstairs"),
    ]
    out = threads.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: (r["parent_id"], r["text"]) for r in out} == {
        1: (None, rows[0][1]), 2: (1, "Not me."), 3: (None, "nothing quoted"), 4: (None, "stairs")
    }


def test_empty_table(spark):
    assert threads.link_quotations(spark.createDataFrame([], "message_id long, text string")).count() == 0
