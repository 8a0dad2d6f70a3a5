"""Replies linked to the messages that they quote. All messages are made up for the tests."""

from gatewatch.llm.quotes import linked_conversations


def links(spark, *messages):
    """Parent, root and depth of each message of one list, by id."""
    rows = spark.createDataFrame([(1, *m) for m in messages], "list_id long, message_id long, text string")
    return {r.message_id: (r.parent_id, r.root_id, r.depth) for r in linked_conversations(rows).collect()}


def test_replies_to_a_missing_message_follow_its_quotes(spark):
    got = links(
        spark,
        (1, "Where is the key?"),
        (2, None),
        (3, ">> Where is the key?\n> Under the mat.\nFound it."),
        (4, ">> Under the mat.\n> Found it.\n>>> Where is the key?\nGood."),
    )
    assert got == {1: (None, 1, 0), 2: (None, 2, 0), 3: (1, 1, 1), 4: (3, 1, 2)}


def test_long_conversations_reach_their_first_message(spark):
    chain = [(0, "line 0"), *((i, f"> line {i - 1}\nline {i}") for i in range(1, 14))]
    assert links(spark, *chain) == {i: (i - 1 if i else None, 0, i) for i in range(14)}


def test_different_texts_with_one_id_all_stay(spark):
    rows = [(1, 1, "First."), (1, 2, "> First.\nYes."), (1, 2, "> First.\nYes."), (1, 2, "> First.\nNo."), (1, 3, "> No.\nWhy?")]
    got = linked_conversations(spark.createDataFrame(rows, "list_id long, message_id long, text string"))
    assert sorted((r.message_id, r.parent_id, r.depth, r.text) for r in got.orderBy("message_id", "text").collect() if r.parent_id) == [
        (2, 1, 1, "No."), (2, 1, 1, "Yes."), (3, 2, 2, "Why?"),
    ]
    assert got.count() == 4


def test_signatures_do_not_decide_the_parent(spark):
    signature = "Kim Example\nExample Works\nRoom 12"
    quoted = "> " + signature.replace("\n", "\n> ")
    got = links(
        spark,
        (1, f"The lift is out of order.\n{signature}"),
        (2, f"Lunch is at noon.\n{signature}"),
        (3, f"> Lunch is at noon.\n{quoted}\nI will be there."),
        (4, f"{quoted}\nWho is this?"),
    )
    assert got == {1: (None, 1, 0), 2: (None, 2, 0), 3: (2, 2, 1), 4: (1, 1, 1)}
