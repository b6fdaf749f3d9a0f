"""The shared stages of the import, built lazily from one folder of tables.

A ``Corpus`` reads the Parquet tables of a folder and exposes each stage of
the import as a DataFrame, built on first use. Jobs in ``collabscope.plans``
create one and take the stages they need, so every job reads its inputs
from the tables and every plan is declared as a whole for Catalyst.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collabscope import config
from collabscope.config import CountryPair
from collabscope.operators import authorships as au
from collabscope.operators import records as rec
from collabscope.operators.countries import alias_rows
from collabscope.sources.tables import read_table


class Corpus:
    """Lazily built import stages over the tables in ``tables_dir``."""

    def __init__(
        self, spark: SparkSession, tables_dir: str, pair: CountryPair = config.DEFAULT_PAIR,
        tables: dict[str, DataFrame] | None = None,
    ):
        """``tables`` holds frames to use in place of the stored tables of those names."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.pair = pair
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.tables_dir, name)
        return self._tables[name]

    # ------------------------------------------------------------ exports

    @cached_property
    def mappings(self) -> dict[str, dict[str, str]]:
        """The mappings of columns that the exports have, however many others the table holds."""
        names = {c.lower() for name in ("wos_records", "scopus_records") for c in self.table(name).columns}
        return rec.column_mappings(self.table("column_mappings").where(F.lower("source_name").isin(sorted(names))))

    @property
    def wos_mapping(self) -> dict[str, str]:
        return self.mappings.get("wos", {})

    @property
    def scopus_mapping(self) -> dict[str, str]:
        return self.mappings.get("scopus", {})

    @cached_property
    def wos_harmonized(self) -> DataFrame:
        return rec.harmonize_columns(self.table("wos_records"), self.wos_mapping)

    @cached_property
    def scopus_harmonized(self) -> DataFrame:
        return rec.harmonize_columns(self.table("scopus_records"), self.scopus_mapping)

    @cached_property
    def wos_scoped(self) -> DataFrame:
        """Harmonized WoS records whose addresses name both countries; identical rows are marked."""
        return rec.scoped_records(self.table("wos_records"), self.wos_mapping, "addresses_w", self.pair, mark_copies=True)

    @cached_property
    def scopus_scoped(self) -> DataFrame:
        """Distinct, harmonized Scopus records whose affiliations name both countries."""
        return rec.scoped_records(self.table("scopus_records"), self.scopus_mapping, "affiliations", self.pair)

    @cached_property
    def wos_winners(self) -> DataFrame:
        """One WoS record per DOI. Identical rows need no removal first: one of them wins."""
        return rec.dedupe_wos_by_citations(rec.in_scope(self.wos_harmonized, "addresses_w", self.pair), None)

    @cached_property
    def scopus_winners(self) -> DataFrame:
        """One Scopus record per DOI, chosen among all in-scope rows."""
        return rec.dedupe_scopus_by_completeness(rec.in_scope(self.scopus_harmonized, "affiliations", self.pair), None)

    # ------------------------------------------------------------ authorships

    @cached_property
    def aliases(self) -> DataFrame:
        return self.table("country_aliases")

    @cached_property
    def alias_list(self) -> list | None:
        """The alias table as rows when it is small enough to hold in a plan, else None."""
        return alias_rows(self.aliases)

    @cached_property
    def wos_authorships(self) -> DataFrame:
        return au.wos_authorships(self.wos_winners, self.aliases, self.alias_list)

    @cached_property
    def scopus_authorships(self) -> DataFrame:
        return au.scopus_authorships(self.scopus_winners, self.aliases, self.alias_list)

    @cached_property
    def wos_classified(self) -> DataFrame:
        return au.classify_authors(self.wos_authorships, self.pair)

    @cached_property
    def scopus_classified(self) -> DataFrame:
        return au.classify_authors(self.scopus_authorships, self.pair)

    # ------------------------------------------------------------ merge

    @property
    def paper_dois(self) -> DataFrame:
        """The DOI of every merged paper, whatever its year."""
        dois = [
            rec.doi_key(rec.in_scope(df, text, self.pair).select("doi"))
            for df, text in ((self.wos_harmonized, "addresses_w"), (self.scopus_harmonized, "affiliations"))
        ]
        return dois[0].unionAll(dois[1]).distinct()

    @cached_property
    def paper_ids(self) -> DataFrame:
        """``doi`` and ``pub_num`` (1, 2, ... in DOI order) of every merged paper; only these are checkpointed."""
        return rec.assign_ids(self.paper_dois, "doi", "pub_num")

    def merged_all(self, with_stats: bool = False, with_ids: bool = True) -> DataFrame:
        """Merged winners before the year cut, optionally with per-paper statistics.

        Ids and statistics are attached to each side's winners before the merge,
        where both tables are partitioned by DOI. Statistics are taken from WoS for
        papers in WoS and from Scopus for the others. Jobs that never read
        ``pub_num`` leave the ids out and stay one lazy plan.
        """
        w, s = self.wos_winners, self.scopus_winners
        if with_stats:
            ws = au.publication_stats(self.wos_authorships, self.pair)
            ss = au.publication_stats(self.scopus_authorships, self.pair)
            w = au.zero_stats(w.join(ws, "doi", "left"))
            s = au.zero_stats(s.join(ss, "doi", "left"))
        if with_ids:
            w, s = w.join(self.paper_ids, "doi"), s.join(self.paper_ids, "doi")
        merged = rec.merge_sources(w, s)
        stats = [
            F.when(F.col("datasource") == rec.SCOPUS, F.col(f"s.{c}")).otherwise(F.col(f"w.{c}")).alias(c)
            for c in au.STAT_COLUMNS if with_stats
        ]
        ids = [F.coalesce("w.pub_num", "s.pub_num").alias("pub_num")] if with_ids else []
        return merged.select(*ids, *merged.columns, *stats)

    def merged(self, with_stats: bool = False, with_ids: bool = True) -> DataFrame:
        """Merged papers cut to the configured year window, with ids unless ``with_ids`` is false."""
        return rec.filter_years(self.merged_all(with_stats, with_ids), config.YEAR_START, config.YEAR_END)

    def analysed(self, with_stats: bool = False, with_ids: bool = True) -> DataFrame:
        """Merged papers whose document type the analysis keeps."""
        return rec.filter_document_types(self.merged(with_stats, with_ids))

    def analysed_by_doi(self) -> DataFrame:
        """Analysed papers whose ``pub_num`` is the DOI itself, for jobs that tell papers apart but return no ids."""
        return self.analysed(with_ids=False).withColumn("pub_num", F.col("doi"))
