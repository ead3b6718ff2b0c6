import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from creditflow.llm import chat_format, conversation_trie, tree_totals
from creditflow.llm.queries import formatted_chats

SCHEMA = "conv_id long, turn long, role string, text string"

# Made-up chats: control strings of the format, shared beginnings, ties, copies, nulls, empty and long texts.
CHATS = [
    (1, 0, "user", "a <turn> \\<image> </turn>"), (1, 1, "assistant", "<\\text>"), (1, 2, "assistant", "ends in <"),
    (2, 0, "user", "a <turn> \\<image> </turn>"), (2, 1, "assistant", "other"),
    (3, 0, "user", "a <turn> \\<image> </turn>"), (3, 1, "assistant", "<\\text>"),
    (4, None, None, None), (4, 0, "assistant", ""), (4, 0, "assistant", ""), (4, 0, "user", "é\U0001f600\n"),
    (5, 0, "<turn>", "role"), (6, 0, "user", "x " * 50_000), (7, None, None, None),
    (10, 0, "user", "a <turn> \\<image> </turn>"), (10, 1, "assistant", "<\\text>"),
]


def ordered(rows):
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in chats.items()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chats_read_back(spark):
    rows = {r.conv_id: r for r in formatted_chats(spark.createDataFrame(CHATS, SCHEMA).repartition(4)).collect()}
    assert rows.keys() == ordered(CHATS).keys()
    for conv, turns in ordered(CHATS).items():
        trained = "".join(text for role, text in turns if role == "assistant")
        assert rows[conv][1:5] == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), sha(trained))


def test_chats_without_id_and_empty(spark):
    turns = spark.createDataFrame([(None, 0, "user", "a"), (None, 0, "user", "a"), (None, 1, "assistant", "b")], SCHEMA)
    assert [r.n_turns for r in formatted_chats(turns).collect()] == [1, 1, 1]
    assert formatted_chats(turns.where("false")).count() == 0


def test_content_parts(spark):
    # Made-up attachments.
    parts = [dict(type="text", text="see <im"), dict(type="text", text="age> and "), dict(type="image", ref="a.png", width=57, height=28),
             dict(type="audio", ref="b.wav", seconds=1.5), dict(type="strange", text="!"), dict(type="document", ref=None, pages=None)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    text = chat_format.chat_text(F.col("segments"))
    row = chat_format.format_chats(turns).select(
        "attachments", chat_format.read_turns(text).alias("turns"), chat_format.trained_text(F.col("segments")).alias("loss")).first()
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", None, 0)]
    assert [tuple(p) for p in row.turns[0].parts] == [
        ("text", "see <image> and "), ("image", None), ("audio", None), ("text", "!"), ("document", None)]
    assert (row.turns[1].role, row.turns[1].parts, row.loss) == ("user", [], "see <image> and !")


def plain_trie(chats):
    """Every beginning of every conversation, counted one by one."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted(((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                    sha(",".join(map(str, sorted(ends[p]))))) for p, m in members.items()))


def test_trie(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS", 2)
    long = [(8, i, "user", f"{i % 3}") for i in range(40)] + [(9, i, "user", f"{i % 3}") for i in range(25)]
    turns = spark.createDataFrame(CHATS + long + [(None, 0, "user", "a")], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(1,), (-20,), (11,), (None,)], "conv_id long")
    chats = {**ordered(CHATS + long), -20: [], 11: []}
    # Turns tie in one conversation; the trie orders those by content, so only other conversations are compared there.
    chats.pop(4)
    got = conversation_trie.conversation_trie(turns.where("conv_id <> 4 or conv_id is null"), ids)
    assert sorted(map(tuple, got.collect())) == plain_trie(chats)
    assert conversation_trie.conversation_trie(turns.where("false")).count() == 0


def test_subtree_totals(spark):
    """A chain, a star, a tree of mixed shape and four chains side by side."""
    shapes = [lambda i: i - 1, lambda i: 0, lambda i: (i * 7919) % i if i % 3 else i - 1, lambda i: i - 4 if i >= 4 else None]
    tree = []
    for n, parent_of in enumerate(shapes):
        for i in range(60):
            parent = parent_of(i) if i else None
            tree.append((100 * n + i, None if parent is None else 100 * n + parent, i % 5 or None))
    total = Counter()
    for node, parent, value in reversed(tree):
        total[node] += value or 0
        total[parent] += total[node]
    got = tree_totals.subtree_totals(spark.createDataFrame(tree, "node long, parent long, value long"), ["value"])
    assert dict(map(tuple, got.collect())) == {n: total[n] for n, _, _ in tree}
