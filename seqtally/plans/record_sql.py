"""Plain SQL (DuckDB dialect) stating what the record-table and line-table jobs return.

Each constant states plainly what one job returns, over the tables
registered as views under their own names; the tests compare the Spark jobs
with these statements.
"""

# The current version of each record: latest loaded_at, ties to the larger record_id.
CURRENT_RECORDS = """
select * exclude (rn) from (
  select *, row_number() over (partition by file_id, record_no order by loaded_at desc, record_id desc) as rn
  from (select distinct * from seq_records)
) where rn = 1
"""

NORMALISED = f"""
select record_id, file_id, seq, upper(regexp_replace(seq, '[^ACGTacgt]', 'N', 'g')) as bases
from ({CURRENT_RECORDS})
"""

NORMALIZE_BASES = f"select record_id, bases from ({NORMALISED})"

REVERSE_COMPLEMENT = f"select record_id, reverse(translate(bases, 'ACGT', 'TGCA')) as revcomp from ({NORMALISED})"

CANONICAL_SEQUENCE = f"""
select record_id, least(bases, reverse(translate(bases, 'ACGT', 'TGCA'))) as canonical from ({NORMALISED})
"""

GC_CONTENT_PER_RECORD = f"""
select record_id,
       coalesce(length(replace(bases, 'N', '')), 0)::bigint as acgt,
       coalesce(length(regexp_replace(bases, '[^CG]', '', 'g')), 0)::bigint as gc,
       case when coalesce(length(replace(bases, 'N', '')), 0) > 0
            then length(regexp_replace(bases, '[^CG]', '', 'g')) / (length(replace(bases, 'N', '')))
       end as gc_fraction
from ({NORMALISED})
"""

GENOME_SUMMARY = f"""
select g.file_id, g.organism, count(*)::bigint as records,
       sum(coalesce(length(r.seq), 0))::bigint as length,
       sum(coalesce(length(replace(r.bases, 'N', '')), 0))::bigint as acgt,
       case when sum(coalesce(length(replace(r.bases, 'N', '')), 0)) > 0
            then sum(coalesce(length(regexp_replace(r.bases, '[^CG]', '', 'g')), 0))
                 / sum(coalesce(length(replace(r.bases, 'N', '')), 0)) end as gc_fraction,
       case when sum(coalesce(length(r.seq), 0)) > 0
            then sum(coalesce(length(regexp_replace(r.bases, '[^N]', '', 'g')), 0)) / sum(coalesce(length(r.seq), 0))
       end as n_fraction
from ({NORMALISED}) r join genome_files g using (file_id)
group by g.file_id, g.organism
"""

RECORD_QUARANTINE = """
select record_id, reason from (
  select record_id,
         case when seq is null then 'null_seq'
              when regexp_full_match(seq, '[\\s\\v]*') then 'empty_seq'
              when not regexp_full_match(seq, '[\\s\\vACGTUNRYKMSWBDHVacgtunrykmswbdhv]*') then 'bad_character'
         end as reason
  from (select distinct * from seq_records)
) where reason is not null
"""

DROP_COMMENT_LINES = "select distinct file_id, line_no, line from fasta_lines where not starts_with(line, ';')"

DROP_HEADER_LINES = "select distinct file_id, line_no, line from fasta_lines where not starts_with(line, '>')"


def record_windows(k: int) -> str:
    """Every N-free window of length k inside current records: record_id, file_id, pos, kmer."""
    step = 256
    return f"""
with r as ({NORMALISED}),
p as (select record_id, file_id, c, substr(bases, c + 1, {step + k - 1}) as piece
      from r, unnest(range(0, length(bases), {step})) t(c) where bases is not null),
w as (select record_id, file_id, c + i as pos, substr(piece, i, {k}) as kmer
      from p, unnest(range(1, least({step}, length(piece) - {k} + 1) + 1)) t(i))
select record_id, file_id, pos, kmer from w where length(kmer) = {k} and not contains(kmer, 'N')
"""


CANON = "least(kmer, reverse(translate(kmer, 'ACGT', 'TGCA')))"

KMERS_PER_RECORD = f"select record_id, pos, kmer from ({record_windows(5)})"

KMER_COUNTS_PER_RECORD = f"""
select record_id, {CANON} as kmer, count(*)::bigint as count from ({record_windows(4)}) group by 1, 2
"""

RECORD_TABLE_KMER_COUNTS = f"""
select 'canonical' as counting_type, {CANON} as kmer, count(*)::bigint as count from ({record_windows(5)}) group by 2
union all
select 'non-canonical', kmer, count(*)::bigint from ({record_windows(5)}) group by 2
"""

KMER_SPECTRUM = f"""
select count as multiplicity, count(*)::bigint as kmers from (
  select {CANON} as kmer, count(*)::bigint as count from ({record_windows(5)}) group by 1
) group by 1
"""

PALINDROMIC_KMER_COUNTS = f"""
select file_id, kmer, count(*)::bigint as count from ({record_windows(6)})
where kmer = reverse(translate(kmer, 'ACGT', 'TGCA')) group by 1, 2
"""

TOP_KMERS = f"""
select file_id, rank::int as rank, kmer, count from (
  select file_id, kmer, count, row_number() over (partition by file_id order by count desc, kmer) as rank
  from (select file_id, kmer, count(*)::bigint as count from ({record_windows(8)}) group by 1, 2)
) where rank <= 10
"""

DROP_AMBIGUOUS_KMERS = f"""
with r as ({NORMALISED}),
w as (select record_id, count(*)::bigint as kept from ({record_windows(5)}) group by 1)
select r.record_id, greatest(coalesce(length(r.bases), 0) - 4, 0)::bigint as windows,
       coalesce(w.kept, 0)::bigint as kept,
       (greatest(coalesce(length(r.bases), 0) - 4, 0) - coalesce(w.kept, 0))::bigint as dropped
from r left join w using (record_id)
"""
