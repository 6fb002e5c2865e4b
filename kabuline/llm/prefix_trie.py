"""The tree of openings that conversations share.

Every turn becomes an id of ``WIDTH`` bytes: a digest of its role and text,
then the number of its words.  A conversation is the chain of its turns' ids,
and an adaptive radix tree over these chains has a place for every opening.
The tree's nodes grow from sorted to indexed to direct layouts as children are
added, and hold a run of bytes without a branch as one path.  Bytes are not
turns: only depths that end a turn give a row.

Conversations with the same turns are gathered first.  Their distinct chains
are cut into ranges of keys, and each range becomes one tree in one task.  An
opening shared by neighbouring ranges begins the first key of the later one;
so each tree knows which of its nodes go on in the next, leaves it to the last
of them to count a node once, and the sums of all its parts are exact.

Null roles and texts count as empty.  Turns of the same number are ordered by
role, then by id; repeated turns all stay.  Rows without a conversation id take
no part, and an empty table gives no nodes.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabuline.llm.tables import ready, saved

WIDTH = 20
WORD = r"[^\x20\x09-\x0D]+"
#: Distinct conversations in one tree, on average.
TREE_KEYS = 20_000
#: A range begins with a conversation of at most so many turns.
CUT_TURNS = 64
#: Ids of conversations that are joined into one text at a time: 2 to this power.
ID_BLOCK_BITS = 16
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_sequences(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """``conv_id`` and ``turns``, the conversation's turn ids in order, as hex."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary"))
    turn_id = F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 8, "0"))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), turn_id.alias("id"))
    return (
        messages.where(F.col(conv_col).isNotNull())
        .groupBy(F.col(conv_col).cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.col("turns.id").alias("turns"))
    )


class Sorted:
    """Up to 16 children beside their first bytes, in order."""

    __slots__ = ("firsts", "nodes")

    def __init__(self):
        self.firsts, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        i = self.firsts.find(byte)
        return self.nodes[i] if i >= 0 else None

    def add(self, byte: int, node: Node) -> Sorted | Indexed:
        if len(self.nodes) == 16:
            larger = Indexed()
            for b, n in zip(self.firsts, self.nodes):
                larger.add(b, n)
            return larger.add(byte, node)
        i = bisect_left(self.firsts, byte)
        self.firsts.insert(i, byte)
        self.nodes.insert(i, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children, found through a table of their places."""

    __slots__ = ("places", "nodes")

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def add(self, byte: int, node: Node) -> Indexed | Direct:
        if len(self.nodes) == 48:
            larger = Direct()
            for b, place in enumerate(self.places):
                if place:
                    larger.add(b, self.nodes[place - 1])
            return larger.add(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Direct:
    """A place for a child of every byte."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def add(self, byte: int, node: Node) -> Direct:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (n for n in self.nodes if n is not None)


class Node:
    """``path`` leads here from the parent; ``end`` is what a key ending here holds."""

    __slots__ = ("path", "end", "children")

    def __init__(self, path: bytes, end: tuple | None = None):
        self.path, self.end, self.children = path, end, Sorted()

    def insert(self, key: bytes, end: tuple) -> None:
        node, at = self, 0
        while True:
            path = node.path
            same = len(path)
            if not key.startswith(path, at):
                same = next((i for i, (x, y) in enumerate(zip(path, key[at:at + same])) if x != y), min(same, len(key) - at))
                node._cut(same)
            at += same
            if at == len(key):
                node.end = end
                return
            child = node.children.get(key[at])
            if child is None:
                node.children = node.children.add(key[at], Node(key[at:], end))
                return
            node = child

    def _cut(self, at: int) -> None:
        """Let the path end after ``at`` bytes, with the rest in a child."""
        lower = Node(self.path[at:], self.end)
        lower.children = self.children
        self.path, self.end, self.children = self.path[:at], None, Sorted().add(lower.path[0], lower)


def tree_rows(root: Node, first: bytes | None, following: bytes | None) -> dict[str, list]:
    """A row for every opening in one range's tree.

    ``first`` is the range's first key and ``following`` the next range's; None
    if there is no range before or after.  ``node`` is set for openings that
    other ranges may share, and ``parent`` for the openings that continue them;
    their counts are this range's parts."""
    depth, up, words, ids, earlier, later = [0], [-1], [0], [md5().digest()], [first is not None], [following is not None]
    ends: list[tuple | None] = [None]
    stack = [(root, b"", 0)]
    while stack:
        node, held, row = stack.pop()
        data = held + node.path
        upto = len(data) - len(data) % WIDTH
        for at in range(0, upto, WIDTH):
            turn = data[at:at + WIDTH]
            place = depth[row] * WIDTH
            before = earlier[row] and first.startswith(turn, place)
            after = later[row] and following.startswith(turn, place)
            up.append(row)
            depth.append(depth[row] + 1)
            words.append(int.from_bytes(turn[-4:]))
            ids.append(md5(ids[row] + turn).digest() if before or after else None)
            earlier.append(before)
            later.append(after)
            ends.append(None)
            row = len(up) - 1
        ends[row] = node.end or ends[row]
        stack += [(child, data[upto:], row) for child in node.children]

    size = len(up)
    least = [e[0] if e else None for e in ends]
    convs = [e[1] if e else 0 for e in ends]
    children, leaves, saved_tokens, parted = [0] * size, [0] * size, [0] * size, [False] * size
    for i in range(size - 1, -1, -1):  # every opening comes after the one it continues
        last = not later[i]
        leaves[i] += last and not parted[i]
        saved_tokens[i] += words[i] * (convs[i] - last)
        if i:
            p = up[i]
            least[p] = least[i] if least[p] is None else min(least[p], least[i])
            convs[p] += convs[i]
            children[p] += last
            leaves[p] += leaves[i]
            saved_tokens[p] += saved_tokens[i]
            parted[p] = True
    shared = [(x or y) for x, y in zip(earlier, later)]
    return {
        "conv_id": least, "depth": depth,
        "parent_conv_id": [None if p < 0 or shared[p] else least[p] for p in up],
        "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved_tokens,
        "ends_sha256": [e and e[2] for e in ends],
        "node": [x if s else None for x, s in zip(ids, shared)],
        "parent": [ids[p] if p >= 0 and shared[p] else None for p in up],
    }


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """``key``, the turn ids of each distinct conversation; ``least`` and
    ``convs``, its smallest conversation id and their number; and
    ``ends_sha256``, the digest of all its ids in order, joined by commas.

    Ids are joined in blocks before the shuffle by key, and the digest reads
    one block after the other, so a conversation with very many copies is
    never held whole."""
    ready(sequences)
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))
    blocks = (
        sequences.select("conv_id", F.unhex(F.array_join("turns", "")).alias("key"))
        .groupBy("key", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block"))
        .agg(F.min("conv_id").alias("least"), F.count("*").alias("convs"), F.array_join(ids, ",").cast("binary").alias("ids"))
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "least", "convs", "ends_sha256"]
        key = digest = None
        least = convs = 0
        for batch in batches:
            out = []
            for k, _, low, n, text in zip(*(c.to_pylist() for c in batch.columns)):
                if k == key:
                    digest.update(b"," + text)
                    convs += n
                    continue
                if key is not None:
                    out.append((key, least, convs, digest.hexdigest()))
                key, least, convs, digest = k, low, n, sha256(text)
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in out], DISTINCT)
        if key is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (key, least, convs, digest.hexdigest())))], DISTINCT)

    return blocks.repartition("key").sortWithinPartitions("key", "block").mapInArrow(
        digests, "key binary, least long, convs long, ends_sha256 string")


DISTINCT = pa.schema([("key", pa.binary()), ("least", pa.int64()), ("convs", pa.int64()), ("ends_sha256", pa.string())])
PARTS = pa.schema([(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *SUMS)]
                  + [("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary())])


def prefix_nodes(sequences: DataFrame, tree_keys: int = TREE_KEYS) -> DataFrame:
    """A row for every opening of the conversations in ``sequences``, which has
    the columns of ``turn_sequences``, with no turns at all as the root.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the
    opening's turns, ``parent_conv_id`` the row one turn shorter, ``n_convs``
    the conversations that begin so, ``n_children`` the openings one turn
    longer.  Over the opening and all that continue it, ``n_leaves`` counts
    those without a continuation, and ``saved_tokens`` the words that need not
    be read again when each opening is read once.  ``ends_sha256`` is the
    digest of the ids of the conversations that end here."""
    distinct = saved(distinct_sequences(sequences), "sequences")
    ranges = -(-distinct.count() // tree_keys)
    begins = distinct.where(F.length("key") <= CUT_TURNS * WIDTH).orderBy(F.xxhash64("key"), "key").limit(max(0, ranges - 1))
    cuts = sorted(bytes(row.key) for row in begins.select("key").collect())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree = [bisect_right(cuts, key) for key in batch.column("key").to_pylist()]
            yield batch.append_column("tree", pa.array(tree, pa.int32()))

    def grow(group: tuple, table: pa.Table) -> pa.Table:
        tree, root = group[0].as_py(), Node(b"")
        for key, *end in zip(*(table.column(c).to_pylist() for c in ("key", "least", "convs", "ends_sha256"))):
            root.insert(key, tuple(end))
        rows = tree_rows(root, cuts[tree - 1] if tree else None, cuts[tree] if tree < len(cuts) else None)
        return pa.table(rows, PARTS)

    placed = distinct.mapInArrow(place, "key binary, least long, convs long, ends_sha256 string, tree int")
    parts = placed.groupBy("tree").applyInArrow(
        grow, "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
        "saved_tokens long, ends_sha256 string, node binary, parent binary")
    parts = saved(parts, "openings")
    shared = parts.where("node is not null").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in SUMS), F.max("ends_sha256").alias("ends_sha256"))
    nodes = parts.where("node is null").unionByName(shared)
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below = nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("above")).drop("above")
    return nodes.where("parent is null").unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", *SUMS,
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
