"""Parameters of one nightly run.

No operator reads the clock: the run date, the batch id, the load time and the external-id prefix
are explicit so that a rerun of a batch gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from ledgerline.session import setting


@dataclass(frozen=True)
class RunParams:
    """What one nightly batch is run for.

    as_of: the run date; closed runs stay active for ``grace_days`` after it.
    batch_id: ``yyyyMMddHHmmss`` of the batch start, stamped on every staged row.
    load_time: the ``extracted_at`` value stamped on every staged row.
    prefix: the external-id prefix the CRM uses for warehouse business ids.
    key_collation: compare CRM match keys under this collation (e.g. ``UTF8_LCASE_RTRIM``); byte
        for byte when unset.
    """

    as_of: dt.date
    grace_days: int = 4
    batch_id: str = ""
    load_time: dt.datetime | None = None
    prefix: str = ""
    key_collation: str | None = None

    @property
    def cutoff(self) -> dt.datetime:
        """Midnight ``grace_days`` before ``as_of``: closed runs closed at or after it stay active."""
        day = self.as_of - dt.timedelta(days=self.grace_days)
        return dt.datetime(day.year, day.month, day.day)

    def with_batch(self, batch_id: str, load_time: dt.datetime) -> "RunParams":
        return replace(self, batch_id=batch_id, load_time=load_time)

    @staticmethod
    def batch_id_for(start: dt.datetime) -> str:
        """The batch id of a batch started at ``start``: ``yyyyMMddHHmmss``."""
        return start.strftime("%Y%m%d%H%M%S")


def params_from_conf(spark) -> RunParams:
    """Read run parameters from the session configuration (``--conf spark.ledgerline.as_of=...``).

    Keys: ``as_of`` (yyyy-MM-dd), ``grace_days``, ``load_time`` (yyyy-MM-dd HH:mm:ss),
    ``batch_id`` (defaults to the load time as yyyyMMddHHmmss), ``id_prefix`` and ``key_collation``.
    """
    as_of = dt.date.fromisoformat(setting(spark, "as_of", "2026-12-14"))
    grace = int(setting(spark, "grace_days", "4"))
    load_time = dt.datetime.fromisoformat(setting(spark, "load_time", "2026-12-14 09:30:00"))
    batch_id = setting(spark, "batch_id", RunParams.batch_id_for(load_time))
    id_prefix = setting(spark, "id_prefix", "EXT9__")
    collation = setting(spark, "key_collation") or None
    return RunParams(as_of=as_of, grace_days=grace, batch_id=batch_id, load_time=load_time, prefix=id_prefix,
                     key_collation=collation)
