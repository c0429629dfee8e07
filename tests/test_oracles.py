"""Spark jobs against plain SQL statements of the same rules, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from seqtally.plans import count_sql, fasta_jobs, record_jobs, record_sql

CASES = [
    (record_jobs.normalize_bases, record_sql.NORMALIZE_BASES),
    (record_jobs.reverse_complement_job, record_sql.REVERSE_COMPLEMENT),
    (record_jobs.canonical_sequence, record_sql.CANONICAL_SEQUENCE),
    (record_jobs.gc_content_per_record, record_sql.GC_CONTENT_PER_RECORD),
    (record_jobs.genome_summary, record_sql.GENOME_SUMMARY),
    (record_jobs.record_quarantine, record_sql.RECORD_QUARANTINE),
    (fasta_jobs.drop_comment_lines, record_sql.DROP_COMMENT_LINES),
    (fasta_jobs.drop_header_lines, record_sql.DROP_HEADER_LINES),
    (record_jobs.kmers_per_record, record_sql.KMERS_PER_RECORD),
    (record_jobs.kmer_counts_per_record, record_sql.KMER_COUNTS_PER_RECORD),
    (record_jobs.record_table_kmer_counts, record_sql.RECORD_TABLE_KMER_COUNTS),
    (record_jobs.kmer_spectrum, record_sql.KMER_SPECTRUM),
    (record_jobs.palindromic_kmer_counts, record_sql.PALINDROMIC_KMER_COUNTS),
    (record_jobs.top_kmers, record_sql.TOP_KMERS),
    (record_jobs.drop_ambiguous_kmers, record_sql.DROP_AMBIGUOUS_KMERS),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _duck(d, sql):
    con = duckdb.connect()
    for t in ("seq_records", "genome_files", "fasta_lines"):
        con.sql(f"create view {t} as select * from read_parquet('{d}/{t}.parquet')")
    return sorted(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, data_root, sf, job, sql):
    d = f"{data_root}/{sf}"
    got = sorted(tuple(_norm(x) for x in r) for r in job(spark, d).collect())
    assert got == _duck(d, sql)


def test_counting_matches_sql(spark, data_root):
    d = f"{data_root}/sf0.001"
    got = sorted(tuple(r) for r in fasta_jobs.count_both(spark, d).collect())
    assert got == _duck(d, count_sql.count_sql(5, "record", "both"))
