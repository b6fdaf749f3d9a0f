"""Reference SQL (DuckDB dialect) stating what queries return, over the same tables.

Each constant is one self-contained statement over the input tables
registered as views under their own names (``wos_records``,
``scopus_records``, ``column_mappings`` and so on). The statements restate
the import rules row by row in plain SQL, independently of the Spark plans, so
that tests can compare a job's output with them on small tables.

The import chain is shared as common table expressions: identical raw rows
removed, columns harmonized, records naming both countries kept, one winner per
DOI, the full outer merge, ids in DOI order and the 2000-2024 cut.
"""

from __future__ import annotations


def _int(x: str) -> str:
    """Text read as an integer: whole numbers such as ``12`` or ``12.0``, else null."""
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_extract(trim({x}), '^[+-]?[0-9]+') AS INTEGER) END)"
    )


def _both(text: str) -> str:
    """True when the lower-cased text names both countries."""
    return f"(contains(lower({text}), 'india') AND contains(lower({text}), 'switzerland'))"


def _asc(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


# Harmonized WoS columns, in export order, and the export columns they come from.
WOS_HARMONIZED = (
    ("doi", "doi"),
    ("authors", "authors"),
    ("author_full_names", "author_full_names"),
    ("article_title", "article_title"),
    ("source_title", "source_title"),
    ("document_type", "document_type"),
    ("language", "language"),
    ("author_keywords", "author_keywords"),
    ("keywords_plus_wos", "keywords_plus"),
    ("abstract", "abstract"),
    ("addresses_w", "addresses"),
    ("affiliations", "affiliations"),
    ("correspondence_address", "reprint_addresses"),
    ("email_addresses", "email_addresses"),
    ("researcher_id_wos", "researcher_ids"),
    ("orcids", "orcids"),
    ("funding_details", "funding_orgs"),
    ("funding_text", "funding_text"),
    ("times_cited", "times_cited_all_databases"),
    ("publisher", "publisher"),
    ("issn", "issn"),
    ("isbn", "isbn"),
    ("year", "publication_year"),
    ("volume", "volume"),
    ("issue", "issue"),
    ("page_count", "number_of_pages"),
    ("book_doi_wos", "book_doi"),
    ("wos_categories", "wos_categories"),
    ("wos_research_areas", "research_areas"),
    ("highly_cited_status", "highly_cited_status"),
    ("hot_paper_status", "hot_paper_status"),
    ("open_access", "open_access_designations"),
    ("pubmed_id", "pubmed_id"),
)

# Harmonized Scopus columns, in export order, and the export columns they come from.
SCOPUS_HARMONIZED = (
    ("authors", "authors"),
    ("author_full_names", "author_full_names"),
    ("author_scopus_id", "author_s_id"),
    ("article_title", "title"),
    ("year", "year"),
    ("source_title", "source_title"),
    ("volume", "volume"),
    ("issue", "issue"),
    ("start_page", "page_start"),
    ("end_page", "page_end"),
    ("page_count", "page_count"),
    ("times_cited", "cited_by"),
    ("doi", "doi"),
    ("scopus_link", "link"),
    ("affiliations", "affiliations"),
    ("addresses_s", "authors_with_affiliations"),
    ("abstract", "abstract"),
    ("author_keywords", "author_keywords"),
    ("index_keywords_scopus", "index_keywords"),
    ("funding_details", "funding_details"),
    ("funding_text", "funding_texts"),
    ("correspondence_address", "correspondence_address"),
    ("publisher", "publisher"),
    ("conference_name", "conference_name"),
    ("conference_date", "conference_date"),
    ("conference_location", "conference_location"),
    ("conference_code", "conference_code"),
    ("issn", "issn"),
    ("isbn", "isbn"),
    ("pubmed_id", "pubmed_id"),
    ("language", "language_of_original_document"),
    ("document_type", "document_type"),
    ("open_access", "open_access"),
)

_WOS_COLS = [h for h, _ in WOS_HARMONIZED]
_SCO_COLS = [h for h, _ in SCOPUS_HARMONIZED]
_WOS_TIES = [c for c in _WOS_COLS if c not in ("doi", "times_cited", "orcids", "page_count", "author_keywords")]
_SCO_TIES = [c for c in _SCO_COLS if c not in ("doi", "abstract", "times_cited", "year", "page_count", "article_title")]
_WOS_SELECT = ", ".join(f"{src} AS {h}" for h, src in WOS_HARMONIZED)
_SCO_SELECT = ", ".join(f"{src} AS {h}" for h, src in SCOPUS_HARMONIZED)

HARMONIZE_WOS_SQL = f"SELECT {_WOS_SELECT} FROM wos_records"
HARMONIZE_SCOPUS_SQL = f"SELECT {_SCO_SELECT} FROM scopus_records"

# The import chain as common table expressions (without the leading WITH).
IMPORT_CTES = f"""
wos_scoped AS (
  SELECT {_WOS_SELECT} FROM (SELECT DISTINCT * FROM wos_records) r WHERE {_both('addresses')}
),
sco_scoped AS (
  SELECT {_SCO_SELECT} FROM (SELECT DISTINCT * FROM scopus_records) r WHERE {_both('affiliations')}
),
wos_keyed AS (
  SELECT * REPLACE (lower(doi) AS doi, {_int('times_cited')} AS times_cited)
  FROM wos_scoped WHERE doi IS NOT NULL
),
wos_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY doi ORDER BY times_cited DESC NULLS LAST, orcids DESC NULLS LAST,
      {_int('page_count')} DESC NULLS LAST, author_keywords ASC NULLS LAST, {_asc(_WOS_TIES)}) AS rn,
    count(*) OVER (PARTITION BY doi) AS n_records
  FROM wos_keyed
),
wos_winners AS (SELECT * EXCLUDE (rn) FROM wos_ranked WHERE rn = 1),
sco_keyed AS (
  SELECT * REPLACE (
    lower(doi) AS doi,
    CASE WHEN abstract <> '[No abstract available]' THEN abstract END AS abstract,
    {_int('times_cited')} AS times_cited,
    {_int('year')} AS year)
  FROM sco_scoped WHERE doi IS NOT NULL
),
sco_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY doi ORDER BY (abstract IS NULL) ASC, times_cited DESC NULLS LAST,
      year ASC NULLS LAST, {_int('page_count')} DESC NULLS LAST, article_title ASC NULLS LAST,
      {_asc(_SCO_TIES)}) AS rn,
    count(*) OVER (PARTITION BY doi) AS n_records
  FROM sco_keyed
),
sco_winners AS (SELECT * EXCLUDE (rn) FROM sco_ranked WHERE rn = 1),
merged_all AS (
  SELECT
    coalesce(w.doi, s.doi) AS doi,
    CASE WHEN w.doi IS NOT NULL AND s.doi IS NOT NULL THEN 'Both'
         WHEN w.doi IS NOT NULL THEN 'WoS' ELSE 'Scopus' END AS datasource,
    least({_int('w.year')}, s.year) AS year,
    greatest({_int('w.page_count')}, {_int('s.page_count')}) AS page_count,
    coalesce(s.article_title, w.article_title) AS article_title,
    coalesce(s.document_type, w.document_type) AS document_type,
    CASE WHEN w.doi IS NOT NULL THEN w.author_keywords ELSE s.author_keywords END AS author_keywords,
    CASE WHEN w.doi IS NOT NULL THEN w.affiliations ELSE s.affiliations END AS affiliations,
    CASE WHEN w.doi IS NOT NULL THEN w.author_full_names ELSE s.author_full_names END AS author_full_names,
    w.times_cited AS times_cited_w,
    s.times_cited AS times_cited_s,
    s.abstract AS abstract_s,
    w.abstract AS w_abstract,
    w.affiliations AS w_affiliations,
    s.affiliations AS s_affiliations,
    w.authors AS w_authors,
    w.author_full_names AS w_author_full_names,
    s.authors AS s_authors,
    s.author_full_names AS s_author_full_names,
    w.wos_categories AS wos_categories,
    w.wos_research_areas AS wos_research_areas,
    w.source_title AS w_source_title,
    w.keywords_plus_wos AS keywords_plus_wos,
    s.index_keywords_scopus AS index_keywords_scopus
  FROM wos_winners w FULL OUTER JOIN sco_winners s ON w.doi = s.doi
),
merged_ids AS (SELECT CAST(row_number() OVER (ORDER BY doi) AS BIGINT) AS pub_num, * FROM merged_all),
merged AS (SELECT * FROM merged_ids WHERE year IS NOT NULL AND year BETWEEN 2000 AND 2024),
analysed AS (
  SELECT * FROM merged
  WHERE coalesce((contains(document_type, 'Article') OR document_type IN ('Book', 'Book chapter',
    'Conference paper', 'Data paper', 'Editorial Material; Book Chapter', 'Proceedings Paper', 'Review',
    'Short survey')) AND NOT contains(document_type, 'Retract'), false)
)
"""


def _with(body: str) -> str:
    return f"WITH {IMPORT_CTES} {body}"


SOURCE_PROFILE_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM wos_records), s AS (SELECT DISTINCT * FROM scopus_records)
SELECT 'WoS' AS source, count(*)::BIGINT AS n_records, min({_int('publication_year')}) AS first_year,
  max({_int('publication_year')}) AS last_year, count(doi)::BIGINT AS n_with_doi,
  round_even(count(doi)::DOUBLE * 100.0 / count(*), 1)::DOUBLE AS pct_with_doi FROM w
UNION ALL
SELECT 'Scopus', count(*)::BIGINT, min({_int('year')}), max({_int('year')}), count(doi)::BIGINT,
  round_even(count(doi)::DOUBLE * 100.0 / count(*), 1)::DOUBLE FROM s
"""


def _label(text: str) -> str:
    return (
        f"CASE WHEN {_both(text)} THEN 'Both' "
        f"WHEN contains(lower({text}), 'switzerland') THEN 'Swiss' "
        f"WHEN contains(lower({text}), 'india') THEN 'India' ELSE 'None' END"
    )


COLLABORATION_SCOPE_COUNTS_SQL = f"""
SELECT 'WoS' AS source, {_label('addresses')} AS label, count(*)::BIGINT AS n FROM wos_records GROUP BY 2
UNION ALL
SELECT 'Scopus', {_label('affiliations')}, count(*)::BIGINT FROM scopus_records GROUP BY 2
"""

DUPLICATE_DOIS_SQL = f"""
WITH k AS (
  SELECT 'WoS' AS source, lower(doi) AS doi FROM (SELECT DISTINCT * FROM wos_records) WHERE {_both('addresses')}
  UNION ALL
  SELECT 'Scopus', lower(doi) FROM (SELECT DISTINCT * FROM scopus_records) WHERE {_both('affiliations')}
)
SELECT source, doi, count(*)::BIGINT AS n_records FROM k WHERE doi IS NOT NULL
GROUP BY source, doi HAVING count(*) > 1 ORDER BY n_records DESC, doi, source
"""

MISSING_DOI_PROFILE_SQL = f"""
WITH m AS (
  SELECT 'WoS' AS source, isbn, issn FROM (SELECT DISTINCT * FROM wos_records)
  WHERE {_both('addresses')} AND doi IS NULL
  UNION ALL
  SELECT 'Scopus', isbn, issn FROM (SELECT DISTINCT * FROM scopus_records)
  WHERE {_both('affiliations')} AND doi IS NULL
)
SELECT source, 'isbn' AS kind, isbn AS value, count(*)::BIGINT AS n_records FROM m WHERE isbn IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT source, 'issn', issn, count(*)::BIGINT FROM m WHERE issn IS NOT NULL GROUP BY 1, 3
"""

NULL_PROFILE_SQL = """
SELECT 'wos_records' AS table_name, column_name, CAST(nulls AS BIGINT) AS nulls,
  (SELECT count(*) FROM wos_records)::BIGINT AS n_rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM wos_records) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'scopus_records', column_name, CAST(nulls AS BIGINT), (SELECT count(*) FROM scopus_records)::BIGINT
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM scopus_records) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
"""

ANY_MATCH_SQL = """
SELECT 'WoS' AS source, coalesce(bool_or(regexp_matches(addresses, 'indian? inst', 'i')), false) AS matched,
  count_if(regexp_matches(addresses, 'indian? inst', 'i'))::BIGINT AS n_matching FROM wos_records
UNION ALL
SELECT 'Scopus', coalesce(bool_or(regexp_matches(authors_with_affiliations, 'indian? inst', 'i')), false),
  count_if(regexp_matches(authors_with_affiliations, 'indian? inst', 'i'))::BIGINT FROM scopus_records
"""

DEDUPE_WOS_SQL = _with(
    "SELECT doi, times_cited, orcids, article_title, year, page_count, author_keywords, "
    "n_records::BIGINT AS n_records FROM wos_winners"
)
DEDUPE_SCOPUS_SQL = _with(
    "SELECT doi, abstract, times_cited, year, article_title, page_count, n_records::BIGINT AS n_records FROM sco_winners"
)

MERGED_RECORDS_SQL = _with(
    "SELECT pub_num, doi, datasource, year, page_count, article_title, document_type, author_keywords, "
    "times_cited_w, times_cited_s, abstract_s FROM merged"
)

YEAR_CONFLICTS_SQL = _with(f"""
SELECT count(*)::BIGINT AS n_both,
  count_if(abs({_int('w.year')} - s.year) > 1)::BIGINT AS n_conflicts,
  count_if({_int('w.year')} IS NULL OR s.year IS NULL)::BIGINT AS n_unknown
FROM wos_winners w JOIN sco_winners s ON w.doi = s.doi
""")

DOCUMENT_TYPE_SCOPE_SQL = _with("""
SELECT document_type,
  coalesce((contains(document_type, 'Article') OR document_type IN ('Book', 'Book chapter', 'Conference paper',
    'Data paper', 'Editorial Material; Book Chapter', 'Proceedings Paper', 'Review', 'Short survey'))
    AND NOT contains(document_type, 'Retract'), false) AS kept,
  count(*)::BIGINT AS n_papers
FROM merged GROUP BY document_type
""")

SOURCE_OVERLAP_SQL = _with("""
SELECT datasource, count(*)::BIGINT AS n,
  round_even(count(*)::DOUBLE * 100.0 / (SELECT count(*) FROM analysed), 0)::DOUBLE AS pct
FROM analysed GROUP BY datasource
""")

FIRST_TITLE_PER_TYPE_SQL = _with("""
SELECT document_type, coalesce(arg_min_null(article_title, pub_num), '') AS first_title
FROM merged GROUP BY document_type
""")

PAPERS_IN_YEAR_RANGE_SQL = _with("SELECT pub_num, year FROM analysed WHERE year BETWEEN 2010 AND 2015")

YEARLY_COUNTS_WITH_BASELINE_SQL = _with("""
SELECT a.year, 'All Fields' AS field, count(*)::BIGINT AS n_papers,
  any_value(g.num_global_articles)::BIGINT AS num_global_articles
FROM analysed a LEFT JOIN global_output g ON a.year = g.year
WHERE a.year <= 2024 GROUP BY a.year
""")

GROWTH_RATIO_SQL = _with("""
, c AS (SELECT year, count(*) AS n FROM analysed WHERE year <= 2024 GROUP BY year)
SELECT 2000 AS y0, 2020 AS y1,
  CASE WHEN (SELECT n FROM c WHERE year = 2000) <> 0
       THEN (SELECT n FROM c WHERE year = 2020)::DOUBLE / (SELECT n FROM c WHERE year = 2000) END AS corpus_ratio,
  CASE WHEN (SELECT num_global_articles FROM global_output WHERE year = 2000) <> 0
       THEN (SELECT num_global_articles FROM global_output WHERE year = 2020)::DOUBLE
            / (SELECT num_global_articles FROM global_output WHERE year = 2000) END AS global_ratio
""")

_AREAS_CTE = """
, areas AS (
  SELECT DISTINCT pub_num, trim(regexp_replace(x, '\\s+', ' ', 'g')) AS research_area
  FROM (SELECT pub_num, unnest(string_split(wos_research_areas, ';')) AS x
        FROM analysed WHERE datasource IN ('WoS', 'Both') AND wos_research_areas IS NOT NULL)
),
classified AS (
  SELECT a.pub_num, a.research_area, t.broad_category
  FROM areas a LEFT JOIN (SELECT DISTINCT research_area, broad_category FROM research_areas) t
    ON a.research_area = t.research_area
  WHERE a.research_area <> ''
),
flags AS (
  SELECT p.pub_num, p.year,
    (SELECT string_agg(DISTINCT c.broad_category, '; ' ORDER BY c.broad_category) FROM classified c
      WHERE c.pub_num = p.pub_num) AS categories,
    coalesce((SELECT bool_or(c.broad_category = 'Life Sciences & Biomedicine') FROM classified c
      WHERE c.pub_num = p.pub_num), false) AS life_sci_biomedicine,
    coalesce((SELECT bool_or(c.broad_category = 'Social Sciences') FROM classified c
      WHERE c.pub_num = p.pub_num), false) AS soc_sci,
    coalesce((SELECT bool_or(c.broad_category = 'Technology') FROM classified c
      WHERE c.pub_num = p.pub_num), false) AS tech,
    coalesce((SELECT bool_or(c.broad_category = 'Physical Sciences') FROM classified c
      WHERE c.pub_num = p.pub_num), false) AS phy_sci,
    coalesce((SELECT bool_or(c.broad_category = 'Arts & Humanities') FROM classified c
      WHERE c.pub_num = p.pub_num), false) AS arts_hum
  FROM analysed p WHERE p.datasource IN ('WoS', 'Both')
)
"""

CLASSIFY_AREAS_SQL = _with(_AREAS_CTE + " SELECT pub_num, research_area, broad_category FROM classified")
CATEGORY_FLAGS_SQL = _with(_AREAS_CTE + " SELECT * FROM flags")
CATEGORY_TREND_SQL = _with(_AREAS_CTE + """
SELECT year, category, n FROM (
  SELECT year, 'life_sci_biomedicine' AS category, count_if(life_sci_biomedicine)::BIGINT AS n FROM flags GROUP BY year
  UNION ALL SELECT year, 'soc_sci', count_if(soc_sci)::BIGINT FROM flags GROUP BY year
  UNION ALL SELECT year, 'tech', count_if(tech)::BIGINT FROM flags GROUP BY year
  UNION ALL SELECT year, 'phy_sci', count_if(phy_sci)::BIGINT FROM flags GROUP BY year
  UNION ALL SELECT year, 'arts_hum', count_if(arts_hum)::BIGINT FROM flags GROUP BY year
) WHERE year < 2025 AND n > 0
""")
MULTI_CATEGORY_PAPERS_SQL = _with(_AREAS_CTE + """
SELECT pub_num, count(DISTINCT broad_category)::BIGINT AS n_categories FROM classified
WHERE broad_category IS NOT NULL GROUP BY pub_num HAVING count(DISTINCT broad_category) >= 2
""")
TAXONOMY_SUMMARY_SQL = _with("""
SELECT (SELECT count(*) FROM analysed WHERE datasource IN ('WoS', 'Both'))::BIGINT AS n_wos_papers,
  (SELECT count(DISTINCT broad_category) FROM research_areas)::BIGINT AS n_broad_categories,
  (SELECT count(DISTINCT research_area) FROM research_areas)::BIGINT AS n_research_areas
""")

MULTIDISCIPLINARY_JOURNALS_SQL = _with("""
, hits AS (
  SELECT w_source_title AS t FROM analysed
  WHERE datasource IN ('WoS', 'Both') AND wos_categories = 'Multidisciplinary Sciences'
)
SELECT journal, count(*)::BIGINT AS n_papers,
  (SELECT count(*) FROM hits)::DOUBLE * 100.0 / (SELECT count(*) FROM analysed) AS pct_of_all
FROM (
  SELECT array_to_string(list_transform(string_split(t, ' '),
    lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') AS journal
  FROM hits
) GROUP BY journal ORDER BY journal
""")

_TOKENS_CTE = """
, periods AS (
  SELECT pub_num,
    CASE WHEN year BETWEEN 2000 AND 2004 THEN '2000-2004' WHEN year BETWEEN 2020 AND 2024 THEN '2020-2024' END
      AS period,
    coalesce(author_keywords, keywords_plus_wos, index_keywords_scopus) AS txt
  FROM analysed
),
raw_tokens AS (
  SELECT pub_num, period, lower(trim(regexp_replace(unnest(string_split(txt, ';')), '\\s+', ' ', 'g'))) AS kw
  FROM periods WHERE period IS NOT NULL AND txt IS NOT NULL
),
tokens AS (
  SELECT pub_num, period,
    CASE WHEN period = '2020-2024' AND starts_with(kw, 'humans') THEN 'human' || substring(kw, 7) ELSE kw END
      AS keyword
  FROM raw_tokens WHERE kw <> ''
),
kept_tokens AS (SELECT * FROM tokens WHERE NOT (period = '2020-2024' AND keyword = 'article')),
freqs AS (
  SELECT period, keyword, count(*)::BIGINT AS freq FROM kept_tokens GROUP BY period, keyword
)
"""

KEYWORD_TOKENS_SQL = _with(_TOKENS_CTE + " SELECT pub_num, period, keyword FROM kept_tokens")
KEYWORD_FREQUENCIES_SQL = _with(_TOKENS_CTE + """
SELECT f.period, f.keyword, f.freq, p.n::BIGINT AS n_papers_with_keywords
FROM freqs f JOIN (SELECT period, count(DISTINCT pub_num) AS n FROM kept_tokens GROUP BY period) p
  ON f.period = p.period
ORDER BY f.period, f.freq DESC, f.keyword
""")
TOP_KEYWORDS_SQL = _with(_TOKENS_CTE + """
, tops AS (
  SELECT period, max(freq) AS top1,
    max(freq) FILTER (WHERE freq < (SELECT max(freq) FROM freqs f2 WHERE f2.period = freqs.period)) AS top2
  FROM freqs GROUP BY period
),
capped AS (
  SELECT f.period, f.keyword,
    CASE WHEN f.period = '2020-2024' AND t.top2 IS NOT NULL AND f.freq = t.top1 THEN t.top2 ELSE f.freq END AS freq,
    CASE WHEN f.period = '2020-2024' AND t.top2 IS NOT NULL THEN t.top2 ELSE t.top1 END AS top
  FROM freqs f JOIN tops t ON f.period = t.period
)
SELECT period, rank::INTEGER AS rank, keyword, freq::BIGINT AS freq FROM (
  SELECT period, keyword, freq, row_number() OVER (PARTITION BY period ORDER BY freq DESC, keyword) AS rank
  FROM capped WHERE freq * 20 >= top
) WHERE rank <= 100
""")

INSTITUTION_NAME_VARIANTS_SQL = """
WITH p AS (SELECT institution, country, trim(standardized_name) AS n FROM prior_resolutions),
k AS (SELECT * FROM p WHERE n IS NOT NULL AND n <> '' AND n <> '---' AND NOT ends_with(n, '!'))
SELECT n AS standardized_name, country, count(DISTINCT institution)::BIGINT AS n_variants,
  count(*)::BIGINT AS n_rows,
  EXISTS (SELECT 1 FROM canonical_institutions c WHERE c.canonical_name = k.n AND c.country = k.country) AS listed
FROM k GROUP BY n, country
"""

# ---------------------------------------------------------------- search

_SEARCH_PAPERS_CTE = """
, papers AS (
  SELECT pub_num, year, doi, article_title, affiliations, author_full_names, abstract_s, wos_categories,
    lower(article_title) AS lc_title, [lower(w_affiliations), lower(s_affiliations)] AS lc_aff, lower(doi) AS lc_doi,
    lower(wos_categories) AS lc_cat,
    [lower(w_author_full_names), lower(w_authors), lower(s_author_full_names), lower(s_authors)] AS lc_authors,
    [lower(w_abstract), lower(abstract_s), lower(article_title)] AS lc_abstract
  FROM analysed
)
"""

_CRITERIA_CTE = """
, crit AS (
  SELECT query_id,
    CASE WHEN trim(title) <> '' THEN lower(trim(title)) END AS q_title,
    CASE WHEN trim(authors) <> '' THEN lower(trim(authors)) END AS q_authors,
    CASE WHEN trim(abstract) <> '' THEN lower(trim(abstract)) END AS q_abstract,
    list_filter(list_transform(coalesce(affiliations, []), lambda p: lower(trim(p))), lambda p: p <> '') AS q_aff,
    CASE WHEN trim(doi) <> '' THEN lower(trim(doi)) END AS q_doi,
    CASE WHEN trim(wos_categories) <> '' THEN lower(trim(wos_categories)) END AS q_cat,
    year_from, year_to
  FROM search_criteria
)
"""

_MATCH = """
  (c.year_from IS NULL OR (p.year IS NOT NULL AND p.year >= c.year_from))
  AND (c.year_to IS NULL OR (p.year IS NOT NULL AND p.year <= c.year_to))
  AND (c.q_title IS NULL OR coalesce(contains(p.lc_title, c.q_title), false))
  AND (c.q_doi IS NULL OR coalesce(contains(p.lc_doi, c.q_doi), false))
  AND (c.q_cat IS NULL OR coalesce(contains(p.lc_cat, c.q_cat), false))
  AND (c.q_authors IS NULL OR coalesce(list_bool_or(list_transform(p.lc_authors,
        lambda v: coalesce(contains(v, c.q_authors), false))), false))
  AND (c.q_abstract IS NULL OR coalesce(list_bool_or(list_transform(p.lc_abstract,
        lambda v: coalesce(contains(v, c.q_abstract), false))), false))
  AND (len(c.q_aff) = 0 OR list_bool_and(list_transform(c.q_aff,
        lambda q: coalesce(contains(p.lc_aff[1], q), false) OR coalesce(contains(p.lc_aff[2], q), false))))
"""

_HITS_CTE = (
    _SEARCH_PAPERS_CTE
    + _CRITERIA_CTE
    + f", hits AS (SELECT c.query_id, p.pub_num FROM crit c JOIN papers p ON {_MATCH})"
)

SEARCH_BY_CRITERIA_SQL = _with(_HITS_CTE + " SELECT query_id, pub_num FROM hits")

RESULT_COUNT_SQL = _with(_HITS_CTE + """
SELECT c.query_id, count(h.pub_num)::BIGINT AS n_hits, CAST(ceil(count(h.pub_num) / 100.0) AS BIGINT) AS n_pages
FROM search_criteria c LEFT JOIN hits h ON c.query_id = h.query_id GROUP BY c.query_id
""")

PAGINATE_RESULTS_SQL = _with(_HITS_CTE + """
SELECT query_id, position, pub_num FROM (
  SELECT query_id, pub_num, CAST(row_number() OVER (PARTITION BY query_id ORDER BY pub_num) AS BIGINT) AS position
  FROM hits
) WHERE position BETWEEN 101 AND 200
""")


def _cut(c: str) -> str:
    return f"CASE WHEN length({c}) > 100 THEN substring({c}, 1, 100) || '...' ELSE {c} END AS {c}"


RESULT_VIEW_SQL = _with(_HITS_CTE + f"""
SELECT h.query_id, h.pub_num, {_cut('abstract_s')}, {_cut('affiliations')}, {_cut('article_title')},
  {_cut('author_full_names')}, p.doi, p.wos_categories, p.year,
  CASE WHEN p.doi IS NOT NULL THEN 'https://doi.org/' || p.doi END AS doi_link
FROM hits h JOIN papers p ON h.pub_num = p.pub_num
""")

REFINE_RESULTS_SQL = _with(_HITS_CTE + """
SELECT h.query_id, h.pub_num FROM hits h JOIN papers p ON h.pub_num = p.pub_num
WHERE coalesce(contains(lower(p.abstract_s), 'glacier'), false)
   OR coalesce(contains(lower(p.affiliations), 'glacier'), false)
   OR coalesce(contains(lower(p.article_title), 'glacier'), false)
   OR coalesce(contains(lower(p.author_full_names), 'glacier'), false)
   OR coalesce(contains(lower(p.doi), 'glacier'), false)
   OR coalesce(contains(lower(p.wos_categories), 'glacier'), false)
   OR coalesce(contains(CAST(p.year AS VARCHAR), 'glacier'), false)
""")

# ---------------------------------------------------------------- works

LATEST_WORKS_CTE = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) AS rn FROM works
  ) WHERE rn = 1
)
"""

LATEST_WORKS_SQL = LATEST_WORKS_CTE + " SELECT * FROM latest"

FILTER_WORKS_SQL = LATEST_WORKS_CTE + """
SELECT id, publication_date, publication_year FROM latest
WHERE publication_date BETWEEN DATE '2000-01-01' AND DATE '2024-12-31'
  AND coalesce(list_bool_or(list_transform(authorships, lambda a: coalesce(list_bool_or(
        list_transform(a.affiliations, lambda f: coalesce(f.country_code = 'IN', false))), false))), false)
  AND coalesce(list_bool_or(list_transform(authorships, lambda a: coalesce(list_bool_or(
        list_transform(a.affiliations, lambda f: coalesce(f.country_code = 'CH', false))), false))), false)
"""

WORK_NESTED_SIZES_SQL = LATEST_WORKS_CTE + """
SELECT id, coalesce(len(topics), 0)::INTEGER AS n_topic_rows, coalesce(len(authorships), 0)::INTEGER AS n_authorships
FROM latest
"""

WORK_AFFILIATIONS_SQL = LATEST_WORKS_CTE + """
, a AS (SELECT id AS work_id, unnest(authorships) AS a FROM latest),
f AS (
  SELECT work_id, a.id AS author_id, a.display_name AS author_name,
    unnest(CASE WHEN len(a.affiliations) > 0 THEN a.affiliations ELSE [NULL] END) AS f
  FROM a
)
SELECT work_id, author_id, author_name, f.id AS institution_id, f.display_name AS institution_name,
  f.country_code AS country_code
FROM f
"""

_WORK_AUTHORS_CTE = """
, wa AS (
  SELECT l.id, u.a.id AS author_id,
    list_filter(list_transform(coalesce(u.a.affiliations, []), lambda f: f.country_code), lambda c: c IS NOT NULL)
      AS codes,
    coalesce(u.a.affiliations, []) AS affs
  FROM latest l, LATERAL (SELECT unnest(coalesce(l.authorships, [])) AS a) u
),
stats AS (
  SELECT l.id,
    (SELECT count(DISTINCT c) FROM (SELECT unnest(codes) AS c FROM wa WHERE wa.id = l.id))::BIGINT AS n_countries,
    (SELECT count(DISTINCT author_id) FROM wa WHERE wa.id = l.id)::BIGINT AS n_authors,
    (SELECT count(DISTINCT f.display_name) FROM (SELECT unnest(affs) AS f FROM wa WHERE wa.id = l.id)
      WHERE f.country_code = 'CH')::BIGINT AS n_swiss_inst,
    (SELECT count(DISTINCT f.display_name) FROM (SELECT unnest(affs) AS f FROM wa WHERE wa.id = l.id)
      WHERE f.country_code = 'IN')::BIGINT AS n_ind_inst,
    (SELECT count(DISTINCT author_id) FROM wa WHERE wa.id = l.id
      AND list_contains(codes, 'CH') AND NOT list_contains(codes, 'IN'))::BIGINT AS n_swiss_auth,
    (SELECT count(DISTINCT author_id) FROM wa WHERE wa.id = l.id
      AND list_contains(codes, 'IN') AND NOT list_contains(codes, 'CH'))::BIGINT AS n_ind_auth,
    (SELECT count(DISTINCT author_id) FROM wa WHERE wa.id = l.id
      AND list_contains(codes, 'CH') AND list_contains(codes, 'IN'))::BIGINT AS n_both_auth
  FROM latest l
)
"""

WORK_AUTHOR_STATS_SQL = LATEST_WORKS_CTE + _WORK_AUTHORS_CTE + " SELECT * FROM stats"

WORKS_PAPERS_SQL = LATEST_WORKS_CTE + _WORK_AUTHORS_CTE + """
SELECT CASE WHEN starts_with(l.id, 'https://works.example.org/') THEN substring(l.id, 27) ELSE l.id END AS work_id,
  'OpenAlex' AS datasource, l.doi, l.title, l.publication_year, l.cited_by_count, l.fwci,
  s.n_countries, s.n_authors, s.n_swiss_inst, s.n_ind_inst, s.n_swiss_auth, s.n_ind_auth, s.n_both_auth
FROM latest l JOIN stats s ON l.id = s.id
"""


# ---------------------------------------------------------------- authorships


def _country(token: str) -> str:
    """Struct of (country, code, match) for a country token, from the alias table."""
    return f"""(
  SELECT CASE
    WHEN {token} IS NULL THEN NULL
    WHEN count(*) FILTER (WHERE lower(a.alias) = lower({token})) > 0 THEN
      {{'country': arg_min(a.country, a.alias) FILTER (WHERE lower(a.alias) = lower({token})),
        'code': arg_min(a.code, a.alias) FILTER (WHERE lower(a.alias) = lower({token})), 'match': 'exact'}}
    WHEN length(regexp_replace({token}, '[^\\pL]', '', 'g')) >= 6
         AND count(*) FILTER (WHERE levenshtein(lower({token}), lower(a.alias)) = 1) = 1 THEN
      {{'country': any_value(a.country) FILTER (WHERE levenshtein(lower({token}), lower(a.alias)) = 1),
        'code': any_value(a.code) FILTER (WHERE levenshtein(lower({token}), lower(a.alias)) = 1), 'match': 'fuzzy'}}
    ELSE {{'country': NULL::VARCHAR, 'code': NULL::VARCHAR, 'match': 'none'}}
  END
  FROM country_aliases a
)"""


AUTHORSHIP_CTES = r"""
, wos_pieces AS (
  SELECT doi, piece FROM (
    SELECT doi, unnest(string_split(regexp_replace(addresses_w, '^\[', ''), '; [')) AS piece
    FROM wos_winners WHERE addresses_w IS NOT NULL
  ) WHERE instr(piece, ']') > 0
),
wos_named AS (
  SELECT DISTINCT doi, unnest(string_split(regexp_extract(piece, '(?s)^(.*)\]', 1), '; ')) AS name,
    nullif(trim(regexp_extract(piece, '(?s)^[^\]]*\](.*)$', 1)), '') AS institution
  FROM wos_pieces
),
wos_authors AS (
  SELECT DISTINCT doi, unnest(string_split(author_full_names, '; ')) AS author FROM wos_winners
),
wos_pairs AS (
  SELECT DISTINCT a.doi, a.author, n.institution
  FROM wos_authors a LEFT JOIN wos_named n ON a.doi = n.doi AND a.author = n.name
),
wos_tokens AS (
  SELECT *, CASE WHEN ends_with(t2, 'USA') THEN 'USA' ELSE t2 END AS token FROM (
    SELECT *, trim(replace(t1, ' (data truncated to fit)', '')) AS t2 FROM (
      SELECT *, CASE WHEN instr(institution, ',') > 0
        THEN trim(regexp_extract(institution, '([^,]*)$', 1)) END AS t1 FROM wos_pairs))
),
sco_pattern AS (
  SELECT '.+?(?:, (?:' || string_agg('\Q' || alias || '\E', '|' ORDER BY length(alias) DESC, alias)
    || ')(?:,|$)|$)' AS pat
  FROM (SELECT DISTINCT alias FROM country_aliases WHERE alias IS NOT NULL AND alias <> '')
),
sco_pieces AS (
  SELECT doi, trim(regexp_replace(p, '\s+', ' ', 'g')) AS piece
  FROM (SELECT doi, unnest(string_split(addresses_s, ';')) AS p FROM sco_winners WHERE addresses_s IS NOT NULL)
),
sco_named AS (
  SELECT DISTINCT doi, name, institution FROM (
    SELECT doi, name, trim(regexp_replace(regexp_replace(part, '^\s*,', ''), ',\s*$', '')) AS institution
    FROM (
      SELECT doi, split_part(piece, ',', 1) AS name,
        unnest(regexp_extract_all(substring(piece, instr(piece, ',') + 1), '(' || (SELECT pat FROM sco_pattern) || ')', 1))
          AS part
      FROM sco_pieces WHERE instr(piece, ',') > 0
    )
  ) WHERE institution <> ''
),
sco_authors AS (
  SELECT DISTINCT doi, unnest(string_split(authors, '; ')) AS author FROM sco_winners
),
sco_pairs AS (
  SELECT DISTINCT a.doi, a.author, n.institution
  FROM sco_authors a LEFT JOIN sco_named n ON a.doi = n.doi AND a.author = n.name
),
sco_tokens AS (
  SELECT *, CASE WHEN instr(institution, ',') > 0 THEN trim(regexp_extract(institution, '([^,]*)$', 1)) END AS token
  FROM sco_pairs
),
wos_auth AS (
  SELECT doi, author, institution, (SELECT r.country FROM (SELECT """ + _country("token") + r""" AS r)) AS country
  FROM wos_tokens
),
sco_auth AS (
  SELECT doi, author, institution, (SELECT r.country FROM (SELECT """ + _country("token") + r""" AS r)) AS country
  FROM sco_tokens
),
wos_classified AS (
  SELECT *,
    (count(DISTINCT country) OVER (PARTITION BY doi, author)
      + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY doi, author))::BIGINT AS n_auth_countries,
    CASE WHEN bool_or(country = 'Switzerland') OVER (PARTITION BY doi, author)
           AND bool_or(country = 'India') OVER (PARTITION BY doi, author) THEN 'Both'
         WHEN bool_or(country = 'Switzerland') OVER (PARTITION BY doi, author) THEN 'Swiss'
         WHEN bool_or(country = 'India') OVER (PARTITION BY doi, author) THEN 'India'
         ELSE 'None' END AS auth_cat
  FROM wos_auth
),
worklist AS (
  SELECT institution, country, datasource, count(DISTINCT doi)::BIGINT AS n_papers,
    count(DISTINCT author)::BIGINT AS n_auth
  FROM (SELECT *, 'WoS' AS datasource FROM wos_auth UNION ALL SELECT *, 'Scopus' FROM sco_auth)
  WHERE country IN ('Switzerland', 'India')
  GROUP BY institution, country, datasource
),
swiss_rows AS (
  SELECT doi, 'WoS' AS datasource, author, institution, country FROM wos_auth WHERE country = 'Switzerland'
  UNION ALL
  SELECT doi, 'Scopus', author, institution, country FROM sco_auth WHERE country = 'Switzerland'
),
named_rows AS (
  SELECT r.*, p.standardized_name FROM swiss_rows r LEFT JOIN (
    SELECT DISTINCT ON (datasource, institution, country) datasource, institution, country, standardized_name
    FROM prior_resolutions
  ) p ON r.datasource = p.datasource AND r.institution = p.institution AND r.country = p.country
)
"""


def _with_authorships(body: str) -> str:
    return f"WITH {IMPORT_CTES} {AUTHORSHIP_CTES} {body}"


WOS_AUTHORSHIPS_SQL = _with_authorships("SELECT doi, author, institution, country FROM wos_auth")
SCOPUS_AUTHORSHIPS_SQL = _with_authorships("SELECT doi, author, institution, country FROM sco_auth")
AUTHOR_CLASSIFICATION_SQL = _with_authorships("SELECT * FROM wos_classified")
UNNEST_AUTHOR_DETAILS_SQL = AUTHOR_CLASSIFICATION_SQL
AUTHOR_DETAILS_NESTED_SQL = _with_authorships("""
SELECT doi, count(*)::BIGINT AS n_rows,
  list({'author': author, 'institution': institution, 'country': country, 'n_auth_countries': n_auth_countries,
        'auth_cat': auth_cat} ORDER BY author ASC NULLS LAST, institution ASC NULLS LAST, country ASC NULLS LAST)
    AS author_details
FROM wos_classified GROUP BY doi
""")

PUBLICATION_STATS_SQL = _with_authorships("""
, rows AS (
  SELECT m.pub_num, r.author, r.institution, r.country
  FROM merged m JOIN wos_auth r ON m.doi = r.doi WHERE m.datasource IN ('WoS', 'Both')
  UNION ALL
  SELECT m.pub_num, r.author, r.institution, r.country
  FROM merged m JOIN sco_auth r ON m.doi = r.doi WHERE m.datasource = 'Scopus'
),
per_author AS (
  SELECT pub_num, author, bool_or(country = 'Switzerland') AS ch, bool_or(country = 'India') AS ind
  FROM rows GROUP BY pub_num, author
),
stats AS (
  SELECT pub_num,
    (count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_countries,
    count(DISTINCT author)::BIGINT AS n_authors,
    (count(DISTINCT institution) + max(CASE WHEN institution IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_inst,
    count(DISTINCT institution) FILTER (WHERE country = 'Switzerland')::BIGINT AS n_swiss_inst,
    count(DISTINCT institution) FILTER (WHERE country = 'India')::BIGINT AS n_ind_inst
  FROM rows GROUP BY pub_num
),
auth AS (
  SELECT pub_num, count_if(ch)::BIGINT AS n_swiss_auth, count_if(ind)::BIGINT AS n_ind_auth,
    count_if(ch AND ind)::BIGINT AS n_both_auth
  FROM per_author GROUP BY pub_num
)
SELECT m.pub_num, coalesce(s.n_countries, 0)::BIGINT AS n_countries, coalesce(s.n_authors, 0)::BIGINT AS n_authors,
  coalesce(s.n_inst, 0)::BIGINT AS n_inst, coalesce(s.n_swiss_inst, 0)::BIGINT AS n_swiss_inst,
  coalesce(s.n_ind_inst, 0)::BIGINT AS n_ind_inst, coalesce(a.n_swiss_auth, 0)::BIGINT AS n_swiss_auth,
  coalesce(a.n_ind_auth, 0)::BIGINT AS n_ind_auth, coalesce(a.n_both_auth, 0)::BIGINT AS n_both_auth
FROM merged m LEFT JOIN stats s ON m.pub_num = s.pub_num LEFT JOIN auth a ON m.pub_num = a.pub_num
""")

INSTITUTION_WORKLIST_SQL = _with_authorships(
    "SELECT * FROM worklist ORDER BY country, n_papers DESC, institution, datasource"
)
PRIMARY_INSTITUTION_ROLLUP_SQL = _with_authorships("""
SELECT country, trim(lower(split_part(institution, ',', 1))) AS "primary", sum(n_papers)::BIGINT AS n_papers,
  sum(n_auth)::BIGINT AS n_auth, count(*)::BIGINT AS n_rows,
  string_agg(DISTINCT institution, '; ' ORDER BY institution) AS names
FROM worklist GROUP BY 1, 2
""")

APPLY_STANDARD_NAMES_SQL = _with_authorships(
    "SELECT doi, datasource, author, institution, standardized_name FROM named_rows"
)
INSTITUTION_GROUP_TREND_SQL = _with_authorships("""
SELECT a.year, coalesce(g.inst_group, 'Others') AS inst_group, count(DISTINCT n.doi)::BIGINT AS n_papers
FROM named_rows n JOIN analysed a ON n.doi = a.doi
LEFT JOIN institution_groups g ON n.standardized_name = g.canonical_name
GROUP BY 1, 2
""")
INSTITUTION_ACTIVE_YEARS_SQL = _with_authorships("""
, years AS (
  SELECT DISTINCT r.institution, r.country, r.datasource, a.year
  FROM (SELECT *, 'WoS' AS datasource FROM wos_auth UNION ALL SELECT *, 'Scopus' FROM sco_auth) r
  JOIN analysed a ON r.doi = a.doi
  WHERE r.country IN ('Switzerland', 'India')
),
runs AS (
  SELECT *, year - row_number() OVER (PARTITION BY institution, country, datasource ORDER BY year) AS grp FROM years
)
SELECT institution, country, datasource, min(year)::INTEGER AS lo, max(year)::INTEGER AS hi
FROM runs GROUP BY institution, country, datasource, grp
""")

RESOLVE_COUNTRY_TOKENS_SQL = """
WITH pieces AS (SELECT unnest(string_split(addresses, ';')) AS p FROM wos_records WHERE addresses IS NOT NULL),
tokens AS (
  SELECT trim(regexp_extract(p, '([^,]*)$', 1)) AS token, count(*)::BIGINT AS n_pieces
  FROM pieces WHERE instr(p, ',') > 0 GROUP BY 1
)
SELECT token, r.country AS country, r.code AS code, r.match AS match, n_pieces
FROM (SELECT token, n_pieces, """ + _country("token") + """ AS r FROM tokens)
"""

SCOPUS_AUTHOR_IDS_SQL = f"""WITH {IMPORT_CTES}
, pairs AS (
  SELECT doi, string_split(authors, '; ') AS a, string_split(author_full_names, '; ') AS f FROM sco_winners
  WHERE authors IS NOT NULL
)
SELECT doi, i::INTEGER AS position, a[i] AS author,
  TRY_CAST(nullif(regexp_replace(regexp_extract(f[i], '(?s)^.*\\(([^()]*)\\)', 1), '[^0-9]', '', 'g'), '') AS BIGINT)
    AS author_id
FROM pairs, range(1, least(len(a), coalesce(len(f), 0)) + 1) t(i)
"""


YEARLY_COUNTS_BY_SOURCE_SQL = _with(
    "SELECT year, datasource, count(*)::BIGINT AS n_papers FROM analysed WHERE year <= 2024 GROUP BY year, datasource"
)

WORKS_AUTHORS_NESTED_SQL = LATEST_WORKS_CTE + """
SELECT CASE WHEN starts_with(id, 'https://works.example.org/') THEN substring(id, 27) ELSE id END AS work_id,
  'OpenAlex' AS datasource, doi, authorships
FROM latest
"""

PARTNER_COUNTRIES_SQL = _with_authorships("""
, rows AS (
  SELECT DISTINCT a.doi, r.country FROM analysed a JOIN wos_auth r ON a.doi = r.doi
  WHERE a.datasource IN ('WoS', 'Both')
  UNION
  SELECT DISTINCT a.doi, r.country FROM analysed a JOIN sco_auth r ON a.doi = r.doi
  WHERE a.datasource = 'Scopus'
)
SELECT country, count(*)::BIGINT AS n_papers, count(*)::DOUBLE * 100.0 / (SELECT count(*) FROM analysed) AS share
FROM rows WHERE country IS NOT NULL AND country NOT IN ('Switzerland', 'India') GROUP BY country
""")


STREAM_LATEST_WORKS_SQL = LATEST_WORKS_CTE + " SELECT id, updated_date, cited_by_count, publication_year, doi FROM latest"

STREAM_YEARLY_WORK_COUNTS_SQL = LATEST_WORKS_CTE + """
SELECT publication_year, count(*)::BIGINT AS n_works FROM latest GROUP BY publication_year
"""

_STRIP = "CASE WHEN starts_with({c}, 'https://works.example.org/') THEN substring({c}, 27) ELSE {c} END"

WORK_TOPICS_SQL = LATEST_WORKS_CTE + f"""
, entries AS (
  SELECT id, unnest(topics) AS t, unnest(generate_series(1, len(topics))) AS pos
  FROM latest WHERE len(topics) > 0
),
ranks AS (
  SELECT id, t.i AS rank, max(t.score) AS score,
    arg_min_null(t.id, pos) FILTER (WHERE t.type = 'topic') AS topic_id,
    arg_min_null(t.display_name, pos) FILTER (WHERE t.type = 'topic') AS topic_name,
    arg_min_null(t.id, pos) FILTER (WHERE t.type = 'subfield') AS subfield_id,
    arg_min_null(t.display_name, pos) FILTER (WHERE t.type = 'subfield') AS subfield_name,
    arg_min_null(t.id, pos) FILTER (WHERE t.type = 'field') AS field_id,
    arg_min_null(t.display_name, pos) FILTER (WHERE t.type = 'field') AS field_name,
    arg_min_null(t.id, pos) FILTER (WHERE t.type = 'domain') AS domain_id,
    arg_min_null(t.display_name, pos) FILTER (WHERE t.type = 'domain') AS domain_name
  FROM entries GROUP BY id, t.i
)
SELECT {_STRIP.format(c='id')} AS work_id, rank::INTEGER AS rank, score,
  {_STRIP.format(c='topic_id')} AS topic_id, topic_name, {_STRIP.format(c='subfield_id')} AS subfield_id, subfield_name,
  {_STRIP.format(c='field_id')} AS field_id, field_name, {_STRIP.format(c='domain_id')} AS domain_id, domain_name
FROM ranks
UNION ALL
SELECT {_STRIP.format(c='id')}, NULL::INTEGER, NULL::DOUBLE, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM latest WHERE coalesce(len(topics), 0) = 0
"""

EXPORT_PAPERS_CSV_SQL = _with("SELECT count(*)::BIGINT AS n_rows, 11 AS n_columns FROM analysed")

EXPORT_SEARCH_CSV_SQL = _with(_HITS_CTE + " SELECT query_id, count(*)::BIGINT AS n_rows FROM hits GROUP BY query_id")

SCAN_PAPERS_FEATHER_SQL = _with("SELECT pub_num, doi, datasource, year FROM merged")



PARSED_FREE_TEXT_CTE = """
, yr AS (
  SELECT query_id, text IS NULL OR trim(text) = '' AS blank,
    TRY_CAST(nullif(regexp_extract(text, '\\b((?:19|20)[0-9]{2})\\b', 1), '') AS INTEGER) AS year,
    regexp_replace(text, '\\b(?:19|20)[0-9]{2}\\b', ' ', 'g') AS rest
  FROM search_requests
),
ops AS (
  SELECT query_id, blank, year,
    CASE WHEN year IS NULL THEN NULL
         WHEN regexp_matches(rest, '(?i)\\bafter\\b') THEN '>='
         WHEN regexp_matches(rest, '(?i)\\bbefore\\b') THEN '<='
         ELSE '=' END AS year_op,
    CASE WHEN year IS NULL THEN rest
         WHEN regexp_matches(rest, '(?i)\\bafter\\b') THEN regexp_replace(rest, '(?i)\\bafter\\b', ' ', 'g')
         WHEN regexp_matches(rest, '(?i)\\bbefore\\b') THEN regexp_replace(rest, '(?i)\\bbefore\\b', ' ', 'g')
         ELSE rest END AS rest,
    []::VARCHAR[] AS phrases, NULL::VARCHAR AS topic
  FROM yr
),
inst1 AS (
  SELECT query_id, blank, year, year_op, topic,
    list_concat(phrases, regexp_extract_all(rest, '((?i)\\buniversity of [\\p{L}\\p{M}\\p{N}_]+)', 1)) AS phrases,
    regexp_replace(rest, '(?i)\\buniversity of [\\p{L}\\p{M}\\p{N}_]+', ' ', 'g') AS rest
  FROM ops
),
inst2 AS (
  SELECT query_id, blank, year, year_op, topic,
    list_concat(phrases, regexp_extract_all(rest, '((?i)\\binstitute of [\\p{L}\\p{M}\\p{N}_]+)', 1)) AS phrases,
    regexp_replace(rest, '(?i)\\binstitute of [\\p{L}\\p{M}\\p{N}_]+', ' ', 'g') AS rest
  FROM inst1
),
inst3 AS (
  SELECT query_id, blank, year, year_op, topic,
    list_concat(phrases, regexp_extract_all(rest, '((?i)[\\p{L}\\p{M}\\p{N}_]+ university\\b)', 1)) AS phrases,
    regexp_replace(rest, '(?i)[\\p{L}\\p{M}\\p{N}_]+ university\\b', ' ', 'g') AS rest
  FROM inst2
),
inst4 AS (
  SELECT query_id, blank, year, year_op, topic,
    list_concat(phrases, regexp_extract_all(rest, '((?i)[\\p{L}\\p{M}\\p{N}_]+ institute\\b)', 1)) AS phrases,
    regexp_replace(rest, '(?i)[\\p{L}\\p{M}\\p{N}_]+ institute\\b', ' ', 'g') AS rest
  FROM inst3
),
c0 AS (
  SELECT query_id, blank, year, year_op, phrases,
    CASE WHEN regexp_matches(rest, '(?is)^(.*?)\\babout\\b(.*)$') THEN lower(regexp_extract(rest, '(?is)^(.*?)\\babout\\b(.*)$', 2)) ELSE topic END AS topic,
    CASE WHEN regexp_matches(rest, '(?is)^(.*?)\\babout\\b(.*)$') THEN lower(regexp_extract(rest, '(?is)^(.*?)\\babout\\b(.*)$', 1)) ELSE rest END AS rest
  FROM inst4
),
c1 AS (
  SELECT query_id, blank, year, year_op, phrases,
    CASE WHEN regexp_matches(rest, '(?is)^(.*?)\\bregarding\\b(.*)$') THEN lower(regexp_extract(rest, '(?is)^(.*?)\\bregarding\\b(.*)$', 2)) ELSE topic END AS topic,
    CASE WHEN regexp_matches(rest, '(?is)^(.*?)\\bregarding\\b(.*)$') THEN lower(regexp_extract(rest, '(?is)^(.*?)\\bregarding\\b(.*)$', 1)) ELSE rest END AS rest
  FROM c0
),
c2 AS (
  SELECT query_id, blank, year, year_op, phrases,
    CASE WHEN regexp_matches(rest, '(?is)^(.*?)\\bon\\b(.*)$') THEN lower(regexp_extract(rest, '(?is)^(.*?)\\bon\\b(.*)$', 2)) ELSE topic END AS topic,
    CASE WHEN regexp_matches(rest, '(?is)^(.*?)\\bon\\b(.*)$') THEN lower(regexp_extract(rest, '(?is)^(.*?)\\bon\\b(.*)$', 1)) ELSE rest END AS rest
  FROM c1
),
c3 AS (
  SELECT query_id, blank, year, year_op, phrases,
    CASE WHEN regexp_matches(rest, '(?is)^(.*?)\\brelated\\s+to\\b(.*)$') THEN lower(regexp_extract(rest, '(?is)^(.*?)\\brelated\\s+to\\b(.*)$', 2)) ELSE topic END AS topic,
    CASE WHEN regexp_matches(rest, '(?is)^(.*?)\\brelated\\s+to\\b(.*)$') THEN lower(regexp_extract(rest, '(?is)^(.*?)\\brelated\\s+to\\b(.*)$', 1)) ELSE rest END AS rest
  FROM c2
),
parsed AS (
  SELECT query_id,
    CASE WHEN NOT blank THEN year END AS year,
    CASE WHEN NOT blank THEN year_op END AS year_op,
    CASE WHEN NOT blank AND len(phrases) > 0 THEN list_transform(phrases, lambda p: trim(regexp_replace(p, '\\s+', ' ', 'g'))) END
      AS affiliations,
    CASE WHEN NOT blank THEN nullif(trim(regexp_replace(topic, '\\s+', ' ', 'g')), '') END AS topic,
    CASE WHEN NOT blank THEN nullif(trim(regexp_replace(rest, '\\s+', ' ', 'g')), '') END AS author
  FROM c3
)
"""

PARSE_FREE_TEXT_SQL = "WITH " + PARSED_FREE_TEXT_CTE.strip().removeprefix(",") + " SELECT * FROM parsed"

FREE_TEXT_SEARCH_SQL = _with(_SEARCH_PAPERS_CTE + PARSED_FREE_TEXT_CTE + """
, crit AS (
  SELECT query_id, NULL::VARCHAR AS q_title, lower(trim(author)) AS q_authors, lower(trim(topic)) AS q_abstract,
    list_filter(list_transform(coalesce(affiliations, []), lambda p: lower(trim(p))), lambda p: p <> '') AS q_aff,
    NULL::VARCHAR AS q_doi, NULL::VARCHAR AS q_cat,
    CASE WHEN year_op IN ('>=', '=') THEN year END AS year_from,
    CASE WHEN year_op IN ('<=', '=') THEN year END AS year_to
  FROM parsed
)
SELECT c.query_id, p.pub_num FROM crit c JOIN papers p ON """ + _MATCH + """
""")


RESOLVE_NAMES_WITH_RESOLVER_SQL = _with_authorships("""
, hits AS (
  SELECT w.institution, w.country, c.canonical_name,
    row_number() OVER (PARTITION BY w.institution, w.country ORDER BY length(c.canonical_name) DESC, c.canonical_name)
      AS rn
  FROM (SELECT DISTINCT institution, country FROM worklist) w
  JOIN (SELECT DISTINCT country, canonical_name FROM canonical_institutions) c
    ON w.country = c.country AND contains(lower(w.institution), lower(c.canonical_name))
)
SELECT w.*, CASE WHEN w.institution IS NULL THEN NULL ELSE coalesce(h.canonical_name, '---') END AS standardized_name
FROM worklist w LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h
  ON w.institution = h.institution AND w.country = h.country
""")


SAMPLE_WORKS_SQL = LATEST_WORKS_CTE + """
SELECT id, publication_year FROM latest ORDER BY md5('42' || id), id LIMIT 100
"""


QUALITY_REPORT_SQL = _with_authorships(f"""
, per_paper AS (
  SELECT m.doi, count(r.doi) AS n_rows, count(r.country) AS n_country
  FROM merged m LEFT JOIN (
    SELECT doi, country, 'WoS' AS src FROM wos_auth UNION ALL SELECT doi, country, 'Scopus' FROM sco_auth
  ) r ON m.doi = r.doi AND r.src = CASE WHEN m.datasource = 'Scopus' THEN 'Scopus' ELSE 'WoS' END
  GROUP BY m.doi
)
SELECT 'wos_records_not_both' AS "check",
  (SELECT count(*) FROM (SELECT DISTINCT * FROM wos_records) WHERE NOT coalesce({_both('addresses')}, false))::BIGINT
    AS violations
UNION ALL SELECT 'scopus_records_not_both',
  (SELECT count(*) FROM (SELECT DISTINCT * FROM scopus_records) WHERE NOT coalesce({_both('affiliations')}, false))::BIGINT
UNION ALL SELECT 'repeated_author_names_wos', (SELECT count(*) FROM (
  SELECT doi, a FROM (SELECT doi, unnest(string_split(author_full_names, '; ')) AS a FROM wos_winners)
  GROUP BY doi, a HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'repeated_author_names_scopus', (SELECT count(*) FROM (
  SELECT doi, a FROM (SELECT doi, unnest(string_split(authors, '; ')) AS a FROM sco_winners)
  GROUP BY doi, a HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'papers_without_author_details', (SELECT count(*) FROM per_paper WHERE n_rows = 0)::BIGINT
UNION ALL SELECT 'papers_without_country', (SELECT count(*) FROM per_paper WHERE n_country = 0)::BIGINT
""")


# Query name to its reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "harmonize_wos": HARMONIZE_WOS_SQL,
    "harmonize_scopus": HARMONIZE_SCOPUS_SQL,
    "source_profile": SOURCE_PROFILE_SQL,
    "collaboration_scope_counts": COLLABORATION_SCOPE_COUNTS_SQL,
    "duplicate_dois": DUPLICATE_DOIS_SQL,
    "missing_doi_profile": MISSING_DOI_PROFILE_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "any_match": ANY_MATCH_SQL,
    "dedupe_wos_by_citations": DEDUPE_WOS_SQL,
    "dedupe_scopus_by_completeness": DEDUPE_SCOPUS_SQL,
    "merged_records": MERGED_RECORDS_SQL,
    "year_conflicts": YEAR_CONFLICTS_SQL,
    "document_type_scope": DOCUMENT_TYPE_SCOPE_SQL,
    "source_overlap": SOURCE_OVERLAP_SQL,
    "first_title_per_type": FIRST_TITLE_PER_TYPE_SQL,
    "papers_in_year_range": PAPERS_IN_YEAR_RANGE_SQL,
    "yearly_counts_with_baseline": YEARLY_COUNTS_WITH_BASELINE_SQL,
    "growth_ratio": GROWTH_RATIO_SQL,
    "classify_areas": CLASSIFY_AREAS_SQL,
    "category_flags": CATEGORY_FLAGS_SQL,
    "category_trend": CATEGORY_TREND_SQL,
    "multi_category_papers": MULTI_CATEGORY_PAPERS_SQL,
    "taxonomy_summary": TAXONOMY_SUMMARY_SQL,
    "multidisciplinary_journals": MULTIDISCIPLINARY_JOURNALS_SQL,
    "keyword_tokens": KEYWORD_TOKENS_SQL,
    "keyword_frequencies": KEYWORD_FREQUENCIES_SQL,
    "top_keywords": TOP_KEYWORDS_SQL,
    "institution_name_variants": INSTITUTION_NAME_VARIANTS_SQL,
    "wos_authorships": WOS_AUTHORSHIPS_SQL,
    "scopus_authorships": SCOPUS_AUTHORSHIPS_SQL,
    "author_classification": AUTHOR_CLASSIFICATION_SQL,
    "unnest_author_details": UNNEST_AUTHOR_DETAILS_SQL,
    "author_details_nested": AUTHOR_DETAILS_NESTED_SQL,
    "publication_stats": PUBLICATION_STATS_SQL,
    "institution_worklist": INSTITUTION_WORKLIST_SQL,
    "primary_institution_rollup": PRIMARY_INSTITUTION_ROLLUP_SQL,
    "apply_standard_names": APPLY_STANDARD_NAMES_SQL,
    "institution_group_trend": INSTITUTION_GROUP_TREND_SQL,
    "institution_active_years": INSTITUTION_ACTIVE_YEARS_SQL,
    "resolve_country_tokens": RESOLVE_COUNTRY_TOKENS_SQL,
    "scopus_author_ids": SCOPUS_AUTHOR_IDS_SQL,
    "yearly_counts_by_source": YEARLY_COUNTS_BY_SOURCE_SQL,
    "partner_countries": PARTNER_COUNTRIES_SQL,
    "scan_papers_feather": SCAN_PAPERS_FEATHER_SQL,
    "import_institution_worklist": INSTITUTION_WORKLIST_SQL,
    "resolve_names_with_resolver": RESOLVE_NAMES_WITH_RESOLVER_SQL,
    "quality_report": QUALITY_REPORT_SQL,
}
