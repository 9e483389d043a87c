"""Test file I/O, table storage and synthetic data generation."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.building import applicant, csv_line, settings
from tests.comparing import assert_same_rows
from thinfile import schema
from thinfile.functions.validation import is_valid
from thinfile.operators.parsing import parse_applicant_records
from thinfile.plans.portfolio import scenarios
from thinfile.queries import QUERIES
from thinfile.sources import files, synthetic
from thinfile.sources.append_table import AppendTable
from thinfile.sources.csv_files import read_applicant_lines, read_csv, write_csv
from thinfile.sources.journal import Journal
from thinfile.sources.keyed_table import KeyedTable
from thinfile.sources.loads import FILE_ROWS_SETTING, LoadStore
from thinfile.sources.tables import read_table, create_local_dataframe
from thinfile.workspace import new_run_dir, get_checkpoint_dir


def list_visible_entries(directory):
    """List the entry names in a directory, excluding Hadoop checksum files."""
    return [path.name for path in directory.iterdir() if path.suffix != ".crc"]


def make_key_value_df(spark, **values):
    return create_local_dataframe(spark, values.items(), "key string, value bigint")


def test_line_numbers_and_ids_are_stable_across_input_splits(spark, tmp_path):
    contents = {
        "a b+c/100%.csv": [f"line {n}" for n in range(500)],
        "short.csv": ["x", "", "y"],
    }
    for name, lines in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_applicant_lines(spark, str(tmp_path))
    assert sorted(
        map(tuple, lines_df.select("file_name", "line_no", "csv_line").collect())
    ) == [
        (name, line_no, line)
        for name, lines in contents.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert lines_df.select("line_id").distinct().count() == 503
    single_file_df = read_applicant_lines(spark, (tmp_path / "short.csv").as_uri())
    assert_same_rows(single_file_df, lines_df.where("file_name = 'short.csv'"))


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    record = applicant(0, occupation='a, "b"', note="n")
    headers = {
        "declared.csv": schema.RECORD_COLUMNS,
        "reordered.csv": ["note", *reversed(schema.RECORD_COLUMNS)],
        "unlabelled.csv": schema.INPUTS,
    }
    for name, header in headers.items():
        cells = [record[column] for column in header]
        (tmp_path / name).write_text(
            "\n".join(map(csv_line, [header, cells, header, cells[1:]]))
        )

    parsed_df = parse_applicant_records(read_applicant_lines(spark, str(tmp_path)))
    assert [row.asDict() for row in parsed_df.select(*schema.INPUTS).collect()] == [
        {name: record[name] for name in schema.INPUTS}
    ] * 3
    assert parsed_df.where("loan_repaid = 1").count() == 2


def test_rejects_files_with_colliding_line_ids(spark, tmp_path, monkeypatch):
    for name in ("a.csv", "bb.csv"):
        (tmp_path / name).write_text("one\ntwo\n")
    monkeypatch.setattr(
        "thinfile.sources.csv_files.file_id", lambda name, *_: F.length(name)
    )
    with pytest.raises(ValueError, match="bb.csv"):
        read_applicant_lines(spark, str(tmp_path))


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_is_lossless_and_rerun_overwrites(spark, tmp_path, single_file):
    texts = [
        " padded ",
        'a "b", c',
        "back\\slash",
        '\\"',
        "#tag",
        "null",
        "🛵",
        "x" * 5000,
        None,
    ]
    schema_ddl = "id bigint, text string, number double"
    df = create_local_dataframe(
        spark, [(n, text, 0.1**n / 3) for n, text in enumerate(texts)], schema_ddl
    )
    write_csv(df.limit(2), str(tmp_path), "table", single_file=single_file)
    path = write_csv(df.repartition(3), str(tmp_path), "table", single_file=single_file)

    assert sorted(read_csv(spark, path, schema_ddl).collect()) == df.collect()
    assert read_csv(spark, path).dtypes == [("id", "int"), *df.dtypes[1:]]
    assert (tmp_path / "table").is_file() == single_file
    assert list_visible_entries(tmp_path) == ["table"]


def test_write_json_overwrites_entire_document(spark, tmp_path):
    path = f"{tmp_path}/new/report.json"
    assert files.read_json(spark, path) is None
    for document in ({"text": "a much longer first edition"}, {"text": "é"}):
        files.write_json(spark, path, document)
        assert files.read_json(spark, path) == document
    assert list_visible_entries(tmp_path / "new") == ["report.json"]


def test_journal_rejects_commit_from_stale_version(spark, tmp_path):
    journal = Journal(spark, f"{tmp_path}/journal", {"total": 0})
    for _ in range(11):
        state = journal.latest()
        journal.advance(state, total=state["total"] + 2)
    with pytest.raises(Exception, match="already exists"):
        journal.advance(state, total=-1)
    assert journal.latest() == {"total": 22, "edition": 11}


def test_append_table_skips_existing_keys(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", ["key"])
    for batch_df in (
        make_key_value_df(spark),
        make_key_value_df(spark, a=1, c=1),
        make_key_value_df(spark, a=2, b=2),
        make_key_value_df(spark),
    ):
        table.append_unseen(batch_df)
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 2), ("c", 1)]


def test_uncommitted_append_is_never_visible(spark, tmp_path):
    make_key_value_df(spark, a=0).write.parquet(str(tmp_path / "task"))
    shutil.copytree(tmp_path / "task", tmp_path / "table/added-killed")
    table = AppendTable(spark, f"{tmp_path}/table", ["key"])
    table.append_unseen(make_key_value_df(spark, a=1))
    assert list(map(tuple, table.read().collect())) == [("a", 1)]


def test_keyed_table_preserves_upserts_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for batch_id, changes in enumerate(
        [dict(a=1, b=1), dict(b=2), dict(b=3, c=3), {}] * 2
    ):
        table.upsert(make_key_value_df(spark, **changes), batch_id)
        table.upsert(make_key_value_df(spark, replayed=0), batch_id)
        expected.update(changes)
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert len(Journal(spark, f"{tmp_path}/_journal", {}).latest()["loads"]) < 6


def test_batch_with_late_duplicate_scans_one_history_file(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ["id"])
    with settings(spark, {FILE_ROWS_SETTING: "400"}):
        for batch in range(24):
            table.append(spark.range(100 * batch, 100 * batch + 100, numPartitions=2))
        new_df = table.unseen(spark.range(2400, 2410).union(spark.range(7, 8)))
    assert sorted(row.id for row in new_df.collect()) == list(range(2400, 2410))
    assert len(new_df.inputFiles()) == 1
    assert table.read().distinct().count() == table.read().count() == 2400
    assert len(table.read().inputFiles()) <= 12
    assert len(list(tmp_path.rglob("*.parquet"))) <= 24


def test_lookup_prunes_files_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with settings(spark, {FILE_ROWS_SETTING: "100"}):
        table.upsert(spark.range(2000).repartition(4).withColumn("value", F.lit("old")))
        table.upsert(spark.range(5, 2000, 990, 1).withColumn("value", F.lit("new")))
        matched_df = table.rows_for(spark.range(5, 2000, 1900))
    assert dict(matched_df.collect()) == {5: "new", 1905: "old"}
    assert len(matched_df.inputFiles()) == 3 and len(table.read().inputFiles()) > 20


def test_large_load_is_sorted_and_deduplicated_in_one_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    df = spark.range(300).select(
        F.nullif("id", F.lit(0)).alias("id"), F.lit("a").alias("value")
    )
    table = KeyedTable(spark, str(tmp_path), ["id"])
    original_write = LoadStore._write
    table.upsert(df.union(df).repartition(2))

    def explain_and_write(store, output_df, kind):
        output_df.explain()
        return original_write(store, output_df, kind)

    monkeypatch.setattr(LoadStore, "_write", explain_and_write)
    with settings(spark, {FILE_ROWS_SETTING: "200"}):
        matched_df = table.rows_for(spark.range(7, 8))
    plan = capsys.readouterr().out
    assert len(matched_df.inputFiles()) == matched_df.count() == 1
    assert table.read().count() == 300 and set(table.read().collect()) == set(
        df.collect()
    )
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_discard_ignores_directories_not_created_by_current_run(spark, tmp_path):
    (tmp_path / "earlier").mkdir()
    files.discard(spark, str(tmp_path / "earlier"))
    assert (tmp_path / "earlier").exists()


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, a=1))
    failing_expr = F.when(
        F.col("key") == "b", F.raise_error("lost executor")
    ).otherwise(F.col("value"))
    with pytest.raises(Exception, match="lost executor"):
        table.upsert(
            make_key_value_df(spark, a=2, b=2)
            .repartition(2)
            .withColumn("value", failing_expr)
        )
    assert dict(table.read().collect()) == {"a": 1}


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_run_dir(spark, "job")
    second = new_run_dir(spark, "job")
    assert first != second and second.startswith(get_checkpoint_dir(spark))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_generated_applicants_match_expected_distributions(spark):
    generated_df = synthetic.generate_applicants(spark, 40_050)
    derived_cols = {"valid": is_valid(), "chance": synthetic.repayment_probability()}
    pdf = generated_df.withColumns(derived_cols).toPandas()
    assert pdf[schema.INCOME].isna().sum() == (~pdf.valid).sum() == 400
    assert (pdf[schema.AGE].min(), pdf[schema.AGE].max()) == (18, 60)
    assert set(pdf[schema.OCCUPATION]) == set(synthetic.OCCUPATIONS)
    assert (pdf[schema.LOCATION] == "urban").mean() == pytest.approx(0.55, abs=0.01)
    for name, (low, high) in synthetic.CLIP_BOUNDS.items():
        assert pdf[name].dropna().between(low, high).all()

    by_location = pdf.groupby(schema.LOCATION)
    assert by_location[schema.UPI].mean().tolist() == pytest.approx([16, 24], abs=0.15)
    assert by_location[schema.UPI].var().tolist() == pytest.approx([30, 30], rel=0.05)
    assert by_location[schema.INCOME].median().tolist() == pytest.approx(
        [34_440, 45_360], rel=0.02
    )
    by_probability = (
        pdf.dropna().groupby(pdf.chance > 0.5)[["chance", schema.LABEL]].mean()
    )
    assert by_probability[schema.LABEL].tolist() == pytest.approx(
        by_probability.chance.tolist(), abs=0.015
    )


def test_generated_applicants_depend_only_on_seed(spark):
    generated_df = synthetic.generate_applicants(spark, 50)
    assert generated_df.where(F.col(schema.INCOME).isNull()).count() == 1
    shuffled_ids_df = spark.range(50, 0, -1).toDF("applicant_id").repartition(3)
    assert_same_rows(synthetic.synthesize(shuffled_ids_df), generated_df)
    assert (
        synthetic.generate_applicants(spark, 50, seed=1)
        .intersect(generated_df)
        .isEmpty()
    )


def make_synthetic_applicants(applicants_df):
    """Return applicants with the same IDs and peer groups but synthetic behavioural features."""
    base_df = applicants_df.select("applicant_id", *schema.TEXT_INPUTS)
    return synthetic.synthesize(base_df.fillna(schema.TEXT_DEFAULTS))


def test_portfolio_scenarios_do_not_synthesize_applicants():
    assert not {"stand_in", "synthesize"} & set(vars(scenarios))


def test_synthetic_applicants_keep_ids_and_peer_groups_but_replace_behaviour(
    spark, awkward_data
):
    synthetic_df = make_synthetic_applicants(
        read_table(spark, awkward_data, "applicants")
    )
    real_df = QUERIES["exact_imputation_audit"](spark, awkward_data)
    preserved_cols = "applicant_id", *schema.TEXT_INPUTS
    assert_same_rows(
        synthetic_df.select(*preserved_cols), real_df.select(*preserved_cols)
    )
    assert synthetic_df.join(real_df, ["applicant_id", schema.AMOUNT]).isEmpty()
    assert synthetic_df.count() - synthetic_df.dropna().count() == 3
