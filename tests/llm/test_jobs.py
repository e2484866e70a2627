"""Tests for the report jobs and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from starloom.llm import jobs, reference_sql, stages
from starloom.llm.documents import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    query,
    read_sample_rows,
    write_table,
)
from tests.support import ordered_rows, rows

EXPECTED_SCHEMAS = {
    jobs.personal_data: "n_email int64, n_ip int64, n_card int64, n_phone int64, base_sha256 string, spans string",
    jobs.byte_pair_round_trip: "n_tokens int64, ids_sha256 string, decoded_sha256 string",
    jobs.document_languages: "held_out bool, lang_pred string, score double",
    jobs.benchmark_overlap: "n_words int64, n_hit int64, n_items int64, items_sha256 string, contaminated bool",
    jobs.boilerplate_lines: "n_lines int64, n_dropped int64, kept_sha256 string",
    jobs.token_files: "start int64, n_tokens int64, ids_crc32 int64",
    jobs.exact_duplicates: "keep_id int64, group_size int64, kept bool, text_sha256 string",
    jobs.quality_scores: "held_out bool, score double, predicted int32",
    jobs.near_duplicates: "fingerprint string, component_id int64",
    jobs.document_shards: "size int64, text_crc32 int64, law string, shard int32, slot int64, grown_shard int32",
}
REFERENCE_QUERIES = {
    jobs.benchmark_overlap: reference_sql.BENCHMARK_OVERLAP,
    jobs.boilerplate_lines: reference_sql.BOILERPLATE_LINES,
    jobs.exact_duplicates: reference_sql.EXACT_DUPLICATES,
}
# The email and IP address are synthetic test data.
PII_TEXT = "é a@b.cd and 10.0.0.1"
RECORDS = [
    *EDGE_CASE_ROWS,
    (9, PII_TEXT),
    *((10 + n, f" Shared\n{generate_text(n)}\n\nshared\r") for n in range(10)),
]


def write_corpus(folder, records, benchmark=(), labels=()):
    extra_columns_ddl = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    document_rows = [(*record, [None, "en"][i % 2]) for i, record in enumerate(records)]
    write_table(
        folder,
        "documents",
        f"doc_id bigint, text string, lang string{extra_columns_ddl}",
        document_rows,
    )
    write_table(folder, "benchmark", "item_id bigint, text string", benchmark)
    write_table(folder, "labels", "doc_id bigint, quality int", labels)
    return str(folder)


@pytest.fixture(scope="module")
def folders(tmp_path_factory, small_dir):
    benchmark = [
        (9, generate_text(3)),
        (10, generate_text(3, 12)),
        (11, "repeated ROW"),
        (None, None),
    ]
    return {
        "sample": small_dir,
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"),
            RECORDS,
            benchmark,
            [(5, 1), (5, 0), (6, 1), (None, None)],
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), []),
    }


@pytest.fixture(scope="module")
def report(spark, folders):
    """Yield a function that returns a job's result for a folder. These small jobs mostly wait, so they run concurrently."""
    cases = [
        (job, folder)
        for job in EXPECTED_SCHEMAS
        for folder in folders
        if folder != "sample" or job in REFERENCE_QUERIES
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            case: pool.submit(
                lambda job, name: job(spark, folders[name]).toArrow(), *case
            )
            for case in cases
        }
        yield lambda job, folder: futures[job, folder].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder, records", [("odd", RECORDS), ("empty", [])])
@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_report_has_expected_schema_and_one_row_per_input_row(
    report, job, folder, records
):
    result = report(job, folder)
    assert (
        ", ".join(f"{field.name} {field.type}" for field in result.schema)
        == f"doc_id int64, {EXPECTED_SCHEMAS[job]}"
    )
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        doc_id for doc_id, _ in records
    )
    nullable_columns = {"doc_id", "keep_id", "component_id", "grown_shard"}
    assert {
        name for name in result.schema.names if result[name].null_count
    } <= nullable_columns


@pytest.mark.parametrize("folder", ["sample", "odd"])
@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_report_matches_reference_sql(report, folders, job, folder):
    assert rows(report(job, folder)) == rows(
        query(folders[folder], REFERENCE_QUERIES[job])
    )


def test_digests_and_holdout_folds_match_documentation(report):
    def get_report_row(job, doc_id):
        return next(
            row[1:] for row in ordered_rows(report(job, "odd")) if row[0] == doc_id
        )

    def sha256(data):
        return hashlib.sha256(data).hexdigest()

    spans = "email:2:8,ip:13:21"
    assert get_report_row(jobs.personal_data, 9) == (
        1,
        1,
        0,
        0,
        sha256(spans.encode()),
        spans,
    )
    packed_ids = b"".join(
        token_id.to_bytes(4, "little") for token_id in (64, 5100, 5752)
    )
    assert get_report_row(jobs.byte_pair_round_trip, 5) == (
        3,
        sha256(packed_ids),
        sha256(b"a repeated row"),
    )
    assert get_report_row(jobs.token_files, 1)[1:] == (1, zlib.crc32(b"\x01\0\0\0"))
    assert get_report_row(jobs.near_duplicates, 2) == ("0" * 16, 1)
    assert get_report_row(jobs.document_shards, 9)[:3] == (
        23,
        zlib.crc32(PII_TEXT.encode()),
        "bytes",
    )
    for job, num_folds, holdout_fold in [
        (jobs.document_languages, 4, 2),
        (jobs.quality_scores, 5, 0),
    ]:
        for doc_id, held_out, *_ in ordered_rows(report(job, "odd")):
            assert held_out == (
                doc_id is not None
                and zlib.crc32(b"%d" % doc_id) % num_folds == holdout_fold
            )


def test_each_stage_removes_injected_bad_documents_and_keeps_clean_ones(
    spark, medium_dir, tmp_path
):
    texts = dict(read_sample_rows(medium_dir, "documents", "doc_id", "text"))
    labels = read_sample_rows(medium_dir, "labels", "doc_id", "quality")
    long_words = {
        doc_id: {word for word in text.lower().split() if len(word) > 9}
        for doc_id, text in texts.items()
    }
    doc_frequency = Counter(word for words in long_words.values() for word in words)
    # A document with several words that appear nowhere else has no duplicate in the sample.
    clean_ids = [
        doc_id
        for doc_id, label in labels
        if label and sum(doc_frequency[word] == 1 for word in long_words[doc_id]) > 8
    ]
    exact_dup_id, near_dup_id, contaminated_id = sorted(
        clean_ids, key=lambda doc_id: abs(len(texts[doc_id]) - 3000)
    )[:3]
    injected_rows = [
        (5001, "BUY!! NOW!! " * 80),
        (5002, texts[exact_dup_id]),
        (5003, texts[near_dup_id].replace(" ", "  ", 1)),
    ]
    records = [*((doc_id, texts[doc_id]) for doc_id, _ in labels), *injected_rows]
    folder = write_corpus(
        tmp_path,
        records,
        [(1, " ".join(texts[contaminated_id].split()[200:230]))],
        labels,
    )

    stage_input_ids = []

    def spy_on_stage(stage):
        def run(session, docs_df, data_dir):
            assert docs_df.schema == read_table(spark, folder, "documents").schema
            stage_input_ids.append(
                {doc_id for doc_id, in rows(docs_df.select("doc_id"))}
            )
            return stage(session, docs_df, data_dir)

        return run

    result_df = stages.run_stages(
        spark,
        folder,
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    removed_by_stage = [
        before - after for before, after in zip(stage_input_ids, stage_input_ids[1:])
    ]
    assert [
        doc_id in removed
        for doc_id, removed in zip(
            [5001, exact_dup_id, 5003, contaminated_id], removed_by_stage
        )
    ] == [True] * 4
    assert len(stage_input_ids[-1].intersection(clean_ids)) > 0.97 * len(clean_ids)
    input_texts = dict(records)
    assert rows(result_df.select("doc_id", "decoded_sha256")) == Counter(
        (doc_id, hashlib.sha256(input_texts[doc_id].encode()).hexdigest())
        for doc_id in stage_input_ids[-1]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filter_stages_return_unmodified_subset_of_edge_case_rows(
    spark, folders, name, stage
):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    filtered_df = stage(spark, docs_df, folders["odd"])
    assert filtered_df.dtypes == docs_df.dtypes and Counter() < rows(
        filtered_df
    ) <= rows(docs_df)


def test_pipeline_handles_empty_tables(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0
