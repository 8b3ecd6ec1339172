"""The model DAG: every built table as a lazy DataFrame of its inputs.

``build_models`` wires the operators together exactly once, so each model is
defined in one place and a job that needs several models shares their plans
(Spark reuses identical shuffle stages inside one query). ``full_build``
materialises the same DAG table by table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from touchline.operators import credit as credit_ops
from touchline.operators import journeys as journey_ops
from touchline.operators import sessions as session_ops
from touchline.operators import staging, star
from touchline.sources.tables import read_table, write_table

# Build order; every model depends only on models before it.
MODEL_NAMES = (
    "stage_events",
    "stage_ad_spend",
    "sessions",
    "channel_daily_spend",
    "channel_daily_sessions",
    "attribution_credit",
    "channel_dimension",
    "date_dimension",
    "session_facts",
    "spend_facts",
    "credit_facts",
    "marketing_performance",
)


@dataclass
class Models:
    """Lazily built models over one set of raw inputs.

    Each attribute is computed on first access from the attributes it
    depends on. Passing ``overrides`` replaces a model by an already
    materialised table, which is how ``full_build`` reads each written table
    back instead of recomputing its lineage.
    """

    raw_events: DataFrame
    raw_spend: DataFrame
    channel_groups: DataFrame
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    materialize_root: str | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def _get(self, name: str, make) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    def _get_written(self, name: str, make) -> DataFrame:
        """A model written on first use and read back, if there is a folder for it."""

        def write() -> DataFrame:
            model = make()
            if self.materialize_root is None:
                return model
            write_table(model, self.materialize_root, name)
            return read_table(model.sparkSession, self.materialize_root, name)

        return self._get(name, write)

    @property
    def stage_events(self) -> DataFrame:
        return self._get("stage_events", lambda: staging.stage_events(self.raw_events))

    @property
    def stage_ad_spend(self) -> DataFrame:
        return self._get("stage_ad_spend", lambda: staging.stage_ad_spend(self.raw_spend))

    @property
    def sessions(self) -> DataFrame:
        # Sessions feed journeys, daily rollups, dimensions and facts; each
        # consumer prunes different columns, so without a materialised
        # copy every one of them would re-stage and re-sessionize the
        # events. Writing them once as Parquet cuts the lineage and lets
        # each consumer read only its columns.
        return self._get_written("sessions", lambda: session_ops.sessionize(self.stage_events))

    @property
    def conversions(self) -> DataFrame:
        return self._get("conversions", lambda: session_ops.conversions(self.sessions))

    @property
    def journeys(self) -> DataFrame:
        return self._get("journeys", lambda: journey_ops.journeys(self.sessions))

    @property
    def channel_daily_spend(self) -> DataFrame:
        return self._get(
            "channel_daily_spend", lambda: star.channel_daily_spend(self.stage_ad_spend)
        )

    @property
    def channel_daily_sessions(self) -> DataFrame:
        return self._get(
            "channel_daily_sessions", lambda: session_ops.channel_daily_sessions(self.sessions)
        )

    @property
    def attribution_credit(self) -> DataFrame:
        return self._get(
            "attribution_credit", lambda: credit_ops.attribution_credit(self.journeys)
        )

    @property
    def session_revenue(self) -> DataFrame:
        return self._get("session_revenue", lambda: credit_ops.session_revenue(self.sessions))

    @property
    def channel_dimension(self) -> DataFrame:
        # Facts look their channels up here. A written dimension has a known, small size, so
        # it is sent to the facts; otherwise each channel's facts would meet in one task.
        return self._get_written(
            "channel_dimension",
            # Sessions and staged spend hold exactly the channel values their
            # daily rollups group by, without the rollups' distinct-user work.
            lambda: star.channel_dimension(self.sessions, self.stage_ad_spend, self.channel_groups),
        )

    @property
    def calendar(self):
        """Array column of every calendar day (see ``star.calendar_days``)."""
        return star.calendar_days(self.sessions, self.stage_ad_spend)

    @property
    def date_dimension(self) -> DataFrame:
        return self._get(
            "date_dimension",
            lambda: star.date_dimension(self.sessions, self.stage_ad_spend),
        )

    @property
    def session_facts(self) -> DataFrame:
        return self._get(
            "session_facts", lambda: star.session_facts(self.sessions, self.channel_dimension)
        )

    @property
    def spend_facts(self) -> DataFrame:
        return self._get(
            "spend_facts",
            lambda: star.spend_facts(self.channel_daily_spend, self.channel_dimension),
        )

    @property
    def credit_facts(self) -> DataFrame:
        return self._get(
            "credit_facts",
            lambda: star.credit_facts(self.attribution_credit, self.channel_dimension),
        )

    @property
    def marketing_performance(self) -> DataFrame:
        return self._get(
            "marketing_performance",
            lambda: star.marketing_performance(
                self.channel_dimension,
                self.calendar,
                self.spend_facts,
                self.session_facts,
                self.session_revenue,
            ),
        )

    def model(self, name: str) -> DataFrame:
        if name not in MODEL_NAMES and name not in ("conversions", "journeys"):
            raise ValueError(f"unknown model {name!r}")
        return getattr(self, name)


def build_models(
    raw_events: DataFrame,
    raw_spend: DataFrame,
    channel_groups: DataFrame,
    overrides: dict[str, DataFrame] | None = None,
    materialize_root: str | None = None,
) -> Models:
    """The model DAG over raw inputs.

    With ``materialize_root``, sessions and the channel dimension are written there
    once on first use and read back by every consumer.
    """
    return Models(raw_events, raw_spend, channel_groups, dict(overrides or {}), materialize_root)
