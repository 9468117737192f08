"""Test the manifest against a reference Merkle tree built level by level in pure Python."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotwatch.llm import jobs, merkle
from tests.llm.support import EDGE_CASE_TEXTS, frame
from tests.support import collect_rows, read_table_rows, collect_sorted_values

LEAF_COLUMN_TYPES = dict(
    zip(
        merkle.LEAF_COLUMNS,
        [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()],
    )
)
# Sizes are at or near powers of three. The last two source names sort differently in UTF-8 and UTF-16.
SOURCE_SIZES = {
    None: 2,
    "": 1,
    "a": 3,
    "B": 4,
    "c": 9,
    "d": 10,
    "e": 27,
    "f": 28,
    "￿": 82,
    "😀": 250,
}
ROWS = [
    (
        1000 * source_index - 7 * n,
        source,
        [None, "", "en"][n % 3],
        [None, -1, n][n % 3],
        EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)],
    )
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for n in range(size)
]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes, arity):
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                {
                    "left": groups[group_index][:offset],
                    "right": groups[group_index][offset + 1 :],
                }
            )
        nodes, positions = [digest(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_reference_tree([hash_leaf(row) for row in by_source[source]], arity)
        for source in sources
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        dict(
            doc_id=row[0],
            source=source,
            leaf=hash_leaf(row),
            subroot=subroot,
            root=root,
            proof=proof + subroot_proof,
        )
        for source, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for row, proof in zip(by_source[source], proofs)
    ]


def table(spark, rows):
    columns = {
        name: pa.array([row[n] for row in rows], dtype)
        for n, (name, dtype) in enumerate(LEAF_COLUMN_TYPES.items())
    }
    return frame(spark, **columns).withColumns(
        dict.fromkeys(["tree", "node", "leaf", "proof", "root"], F.lit(0))
    )


def assert_manifest(manifest_df, expected):
    assert sorted(collect_rows(manifest_df), key=repr) == sorted(expected, key=repr)


def test_job_matches_reference(spark, small_data):
    rows = [
        tuple(row[name] for name in LEAF_COLUMN_TYPES)
        for row in read_table_rows(small_data, "documents")
    ]
    assert_manifest(jobs.corpus_manifest(spark, small_data), reference_manifest(rows))


@pytest.mark.parametrize(
    "shape",
    [merkle.TreeConfig(), merkle.TreeConfig(3, 2), merkle.TreeConfig(2, 3)],
    ids=str,
)
def test_edge_case_rows_match_reference_across_tree_configs(spark, shape):
    rows = [
        *ROWS,
        *[(5, "twins", "en", 1, "x")] * 2,
        (5, "twins", "en", 1, "y"),
        (None, "twins", None, None, None),
    ]
    assert_manifest(
        merkle.build_manifest(table(spark, rows), shape),
        reference_manifest(rows, shape.arity),
    )


def test_single_leaf_hash_equals_root(spark):
    single_doc_df = table(spark, [(7, None, "", 2, "é")])
    leaf = digest("1:7-0:1:22:é")
    audit_df = merkle.verify_documents(
        merkle.build_manifest(single_doc_df), single_doc_df
    ).withColumn("proof", merkle.proof_digest(F.col("proof")))
    assert collect_sorted_values(audit_df, *audit_df.columns) == [
        (7, None, leaf, leaf, leaf, digest(), leaf, True)
    ]


def test_verification_fails_only_for_changed_missing_or_conflicting_documents(spark):
    rows = [(doc_id, "s", "en", 0, "") for doc_id in (None, *range(9))]
    tampered_rows = [
        *rows[:2],
        (1, "s", "en", 0, None),
        (2, "se", "n", 0, ""),
        (4, "s", "en", 0, "x"),
        *rows[5:],
        rows[-1],
    ]
    audit_df = merkle.verify_documents(
        merkle.build_manifest(table(spark, rows)), table(spark, tampered_rows)
    )
    outcomes = {
        row["doc_id"]: (row["verified"], row["folded_root"] is None)
        for row in collect_rows(audit_df)
    }
    expected_failures = {
        1: (False, False),
        2: (False, False),
        3: (False, True),
        4: (False, False),
    }
    assert outcomes == {row[0]: (True, False) for row in rows} | expected_failures
    assert audit_df.count() == len(rows)


def test_subtrees_need_one_shuffle_and_proofs_need_no_join(spark, capsys):
    nodes_df = spark.range(5_000).selectExpr(
        "string(id % 2) AS tree", "struct(string(id) AS digest, id AS rank) AS node"
    )
    merkle._build_subtrees(nodes_df, 3, 6).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    merkle.build_manifest(table(spark, ROWS[:20])).explain()
    assert "Join" not in capsys.readouterr().out


def test_manifest_diff_reports_added_removed_and_changed_documents(spark):
    def make_manifest(*rows):
        return merkle.build_manifest(
            table(
                spark,
                [(doc_id, source, "en", 1, text) for doc_id, source, text in rows],
            )
        )

    unchanged_rows = [
        (1, "still", "a"),
        (2, "still", None),
        (3, None, ""),
        (4, "s", "copied"),
    ]
    before_df = make_manifest(
        *unchanged_rows,
        (5, None, None),
        (6, "s", "moved"),
        (7, "gone", "x"),
        (None, "s", "old"),
    )
    after_df = make_manifest(
        *unchanged_rows,
        unchanged_rows[-1],
        (5, None, ""),
        (6, "t", "moved"),
        (8, "s", "x"),
        (None, "s", "new"),
    )
    keyed_changes = [
        (4, "added"),
        (5, "changed"),
        (6, "changed"),
        (7, "removed"),
        (8, "added"),
    ]
    null_id_changes = [(None, "added"), (None, "removed")]
    assert (
        collect_sorted_values(
            merkle.diff_manifests(before_df, after_df), "doc_id", "change"
        )
        == keyed_changes + null_id_changes
    )
    assert merkle.diff_manifests(before_df, before_df).isEmpty()
    assert (
        collect_sorted_values(
            merkle.diff_manifests(before_df, before_df.limit(0)), "change"
        )
        == ["removed"] * 8
    )
