"""Test raw file ingestion and the storage location of intermediate results."""

import json
import logging
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from plaudit.functions.json_members import members
from plaudit.operators.quality import infer_fields
from plaudit.plans import ingest
from plaudit.plans.vectors import load_word_vectors
from plaudit.runtime import scratch
from plaudit.sources import dump
from plaudit.sources.lines import read_lines
from plaudit.sources.names import read_name_files
from plaudit.sources.tables import SCHEMAS
from plaudit.sources.vectors import export_word_vectors, read_export, read_word_vectors
from tests.support import assert_same_rows, make_dataframe, settings, to_tuples


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    contents = {
        name: [f"{name} {'x' * (i % 40)}" for i in range(200)] for name in ("a", "b")
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        numbered_df = read_lines(spark, [str(tmp_path)], numbered=True)
    assert_same_rows(
        numbered_df.select("line_id", "line"),
        enumerate(contents["a"] + contents["b"], start=1),
    )


def test_name_files_are_filtered_by_extension(spark, tmp_path):
    (tmp_path / "a.txt").write_text("Null,F,3\nname,gender,total\n")
    (tmp_path / "b.csv").write_text("Bo,M,1\nBo,M,1\n")
    assert to_tuples(read_name_files(spark, str(tmp_path))) == [
        ("txt", "a.txt", "Null", "F", 3)
    ]
    assert (
        to_tuples(read_name_files(spark, str(tmp_path), ".csv."))
        == [("csv", "b.csv", "Bo", "M", 1)] * 2
    )
    with pytest.raises(ValueError, match="extension"):
        read_name_files(spark, str(tmp_path), "json")


@pytest.mark.parametrize("read", [read_name_files, read_word_vectors, dump.read_dump])
def test_missing_input_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="absent"):
        read(spark, str(tmp_path / "absent"))


def test_duplicate_words_keep_last_valid_vector(spark, tmp_path):
    (tmp_path / "vectors.txt").write_text(
        '3 2\n" 1 2\nnull 1 1\nnull 3 -4e0\nnull NaN 5\nnull 6\n'
    )
    vectors_df = read_word_vectors(spark, str(tmp_path / "vectors.txt"), dimensions=2)
    assert_same_rows(vectors_df, [('"', 2, [1.0, 2.0]), ("null", 4, [3.0, -4.0])])


def test_exported_vectors_round_trip_exactly(spark, tmp_path):
    bits = np.random.default_rng(0).integers(0, 0x7F800000, (4, 50), dtype=np.uint32)
    rows = [
        (word, 7, values.view(np.float32).tolist())
        for word, values in zip(["null", '"', "café", "1"], bits)
    ]
    export_word_vectors(
        make_dataframe(
            spark, "word string, occurrences bigint, vector array<float>", rows
        ),
        str(tmp_path),
    )
    assert sorted(
        to_tuples(read_export(spark, str(tmp_path), dimensions=50))
    ) == sorted(rows)


def test_export_preserves_leading_byte_order_mark_in_words(spark, tmp_path):
    rows = [("\ufeffgood", 1, [1.0]), ("good", 2, [2.0]), ("\ufeff", 3, [3.0])]
    for i, num_partitions in enumerate((1, 3)):
        df = make_dataframe(
            spark, "word string, occurrences bigint, vector array<float>", rows
        ).coalesce(num_partitions)
        export_word_vectors(df, f"{tmp_path}/{i}")
        assert_same_rows(read_export(spark, f"{tmp_path}/{i}", dimensions=1), rows)


def test_integers_are_validated_without_precision_loss(spark):
    cases = {
        "1e-400": None,
        "4.0000000000000000001e0": None,
        f"4.{'0' * 50}1": None,
        "1e999999999999999999999": None,
        "9007199254740993e0": 9007199254740993,
        "-9.223372036854775808E+18": -(2**63),
        f"4{'0' * 1200}e-1200": 4,
        "0e99": 0,
    }
    lines_df = make_dataframe(
        spark,
        "kind string, line string",
        [("review", f'{{"review_id": 1, "stars": {n}}}') for n in cases],
    )
    expected = [
        ("wrong_type" if stars is None else "ok", stars) for stars in cases.values()
    ]
    assert to_tuples(dump.validate(lines_df).select("status", "stars")) == expected


def test_undeclared_fields_accept_any_valid_json(spark):
    values = {
        "double": "7" * 1200,
        "array": "[" * 1100 + "]" * 1100,
        "struct": '{"a": 1, "a": 2}',
        "cut": "[[1,]]",
    }
    lines = [
        ("tip", f'{{"{name}": {value}, "text": "kept"}}')
        for name, value in values.items()
    ]
    lines = make_dataframe(spark, "kind string, line string", lines)
    assert to_tuples(dump.validate(lines).select("status", "text")) == [
        ("ok", "kept")
    ] * 3 + [("malformed", None)]
    types_df = infer_fields(dump.with_json_fields(lines)).select(
        "field_name", "field_type"
    )
    assert dict(to_tuples(types_df)) == {
        "double": "double",
        "array": "array",
        "struct": "struct",
        "text": "string",
    }


@given(
    st.lists(
        st.sampled_from(
            [*"{}[]:, ", '"a"', '"b":', '"c":1', "-1.5", "01", "null", '"\\x"']
        ),
        max_size=8,
    )
)
@example(['"b":', "[", "{", '"c":1', "}", ",", "[", "]", "]", ",", '"c":1'])
def test_fallback_json_parser_matches_stdlib(fragments):
    line = f"{{{''.join(fragments)}}}"
    try:
        expected = (
            json.loads(line)
            if len(json.loads(line)) == len(json.loads(line, object_pairs_hook=list))
            else None
        )
    except ValueError:
        expected = None
    actual = members(line)
    assert (
        None if actual is None else {name: json.loads(text) for name, text in actual}
    ) == expected


def test_import_dump_with_custom_dialect(spark, tmp_path, caplog):
    (tmp_path / "review.json").write_text(
        '{"review_id": "r1", "when": "13/04/2016"}\n{"review_id": 2}'
    )
    dialect = dump.Dialect(
        {"date": "when"},
        text_review_ids=True,
        date_formats=["MM/dd/yyyy", "dd/MM/yyyy"],
    )
    for kind in ("tip", "user", "business"):
        with pytest.raises(FileNotFoundError, match=f"{kind}.json"):
            dump.import_dump(spark, str(tmp_path), str(tmp_path / "tables"), dialect)
        (tmp_path / f"{kind}.json").touch()
    with caplog.at_level(logging.INFO, "plaudit"):
        loaded_dump = dump.import_dump(
            spark, str(tmp_path), str(tmp_path / "tables"), dialect
        )
    assert to_tuples(
        loaded_dump.tables["review"].read().select("review_key", "date")
    ) == [("r1", "2016-04-13")]
    assert caplog.messages == ["review: 1 lines ok", "review: 1 lines wrong_type"]


def test_validation_assigns_first_matching_status(spark):
    # The invalid lines are intentional test input.
    cases = [
        ("photo", " \t", "blank"),
        ("photo", "{", "unknown_kind"),
        ("tip", '{"text": "a"} trailing', "malformed"),
        ("tip", '{"text": "a"},1]', "malformed"),
        ("tip", '[{"text": "a"}]', "malformed"),
        ("review", '{"stars": "5"}', "wrong_type"),
        ("review", '{"review_id": 1.0}', "wrong_type"),
        ("review", '{"review_id": 1, "stars": 9.223372036854775808e18}', "wrong_type"),
        ("review", '{"Review_Id": 1}', "no_id"),
        (
            "review",
            '{"review_id": -9223372036854775808, "stars": 50.00, "name": 1}',
            "ok",
        ),
        ("tip", "{}", "ok"),
    ]
    lines_df = make_dataframe(
        spark, "kind string, line string", [case[:2] for case in cases]
    )
    assert [row.status for row in dump.validate(lines_df).collect()] == [
        case[2] for case in cases
    ]


def test_hash_review_ids_generates_deterministic_surrogate_keys(spark):
    texts = ['{"review_id": "abc"}', '{"review_id": "abc"}', '{"stars": 5}']
    lines_df = make_dataframe(
        spark, "kind string, line string", [("review", text) for text in texts]
    )
    first, duplicate, other = dump.records(
        dump.validate(lines_df, dump.Dialect(hash_review_ids=True)), "review"
    ).collect()
    assert first.review_id == duplicate.review_id != other.review_id


def test_dump_loads_idempotently_into_typed_tables(spark, tmp_path):
    (tmp_path / "review.json").write_text(
        '{"review_id": 1, "stars": 4.0, "extra": []}\nnot json\n'
    )
    lines_df = dump.read_dump(spark, str(tmp_path))
    loaded_dump = dump.LoadedDump(spark, str(tmp_path / "loaded"))
    for _ in range(2):
        loaded_dump.load(dump.validate(lines_df), dump.content_fingerprint(lines_df))

    reviews_df = loaded_dump.tables["review"].read()
    assert (
        reviews_df.drop("line_id").dtypes
        == make_dataframe(spark, SCHEMAS["reviews"], []).dtypes
    )
    assert to_tuples(reviews_df) == [(1, 1, None, None, None, 4, None)]
    assert to_tuples(loaded_dump.quarantine.read()) == [
        (2, "review", "malformed", "not json")
    ]


def test_jobs_accept_raw_files_instead_of_line_tables(spark, tmp_path):
    files = {
        "dump/user.json": '{"user_id": "u", "name": "Bo"}',
        "names/a.txt": "Bo,M,1",
        "vectors.txt": "a" + " 1" * 100,
    }
    for name, content in (
        files | {f"dump/{kind}.json": "" for kind in ("review", "tip", "business")}
    ).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    assert ("users", 1, None, None, None, 1) in to_tuples(
        ingest.open_dataset(spark, str(tmp_path))
    )
    assert ingest.load_dump(spark, str(tmp_path)).first()[:3] == (1, "user", "ok")
    assert load_word_vectors(spark, str(tmp_path)).first()[:2] == ("a", 1)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialised_df = scratch.materialise(spark.range(3), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert scratch.get_scratch_root(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_stub_session("yarn"))
