"""Plain SQL (DuckDB dialect) stating what the FASTA counting jobs return.

The tests run these statements over the same Parquet tables, registered as
views under their table names, and compare with the Spark results.  They
state the semantics plainly (a file's sequence is the string aggregation of
its sequence lines), which is fine for test-sized tables but not for scale.
"""

# The joined, normalised sequence of each FASTA file (continuous scope) and of
# each record (record scope), as views used by the statements below.
FILE_SEQUENCES = r"""
with l as (select distinct file_id, line_no, regexp_replace(line, '\r$', '') as line from fasta_lines),
k as (
  select file_id, line_no, line,
         sum(case when starts_with(line, '>') then 1 else 0 end) over (partition by file_id order by line_no) as record_no
  from l
),
s as (
  select file_id, record_no, line_no, upper(regexp_replace(line, '[^ACGTacgt]', 'N', 'g')) as b
  from k
  where not starts_with(line, '>') and not starts_with(line, ';') and not regexp_full_match(line, '\s*')
)
select file_id, record_no, line_no, b from s
"""


def windows_sql(k: int, scope: str) -> str:
    """All windows (with N) of length k, per unit, as (file_id, record_no, pos, kmer)."""
    unit = "file_id, -1 as record_no" if scope == "continuous" else "file_id, record_no"
    group = "file_id" if scope == "continuous" else "file_id, record_no"
    step = 256
    return f"""
with seqs as ({FILE_SEQUENCES}),
u as (select {unit}, string_agg(b, '' order by line_no) as seq from seqs group by {group}),
p as (select file_id, record_no, c, substr(seq, c + 1, {step + k - 1}) as piece
      from u, unnest(range(0, length(seq), {step})) t(c)),
w as (select file_id, record_no, c + i as pos, substr(piece, i, {k}) as kmer
      from p, unnest(range(1, least({step}, length(piece) - {k} + 1) + 1)) t(i))
select file_id, record_no, pos, kmer from w where length(kmer) = {k} and not contains(kmer, 'N')
"""


def count_sql(k: int, scope: str, counting_type: str) -> str:
    """(counting_type, kmer, count) over all files for the given options."""
    parts = []
    if counting_type in ("canonical", "both"):
        parts.append(
            f"""select 'canonical' as counting_type,
                   least(kmer, reverse(translate(kmer, 'ACGT', 'TGCA'))) as kmer, count(*)::bigint as count
            from ({windows_sql(k, scope)}) group by 2"""
        )
    if counting_type in ("non-canonical", "both"):
        parts.append(
            f"""select 'non-canonical' as counting_type, kmer, count(*)::bigint as count
            from ({windows_sql(k, scope)}) group by 2"""
        )
    return " union all ".join(parts)
