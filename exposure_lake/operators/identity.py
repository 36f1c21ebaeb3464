"""Stable identities of observations: exposure id, dedupe key and event id.

All three are pure functions of the row, so a retried task or a replayed load
computes the same values; no random number or wall clock is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digest32(*parts: Column) -> Column:
    """First 32 hex characters of SHA-256 over the parts joined by '|' (NULL as '')."""
    text = F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return F.substring(F.sha2(text, 256), 1, 32)


def exposure_id(office: Column, asset: Column, dst_ip: Column, port: Column, protocol: Column,
                cls: Column) -> Column:
    """Identity shared by every observation of one exposure.

    ``protocol`` is the service name for nmap and the template id for Nuclei;
    transport and URL path are deliberately left out.
    """
    return _digest32(office, asset, dst_ip, port, protocol, cls)


def dedupe_key(office: Column, asset: Column, dst_ip: Column, port: Column, protocol: Column, cls: Column,
               product: Column) -> Column:
    """A finer identity that also includes the service product."""
    return _digest32(office, asset, dst_ip, port, protocol, cls, product)


def event_id(batch_time: dt.datetime, *origin: Column) -> Column:
    """A UUID version 7: batch time in Unix milliseconds, then bits from the row's origin.

    ``origin`` names where the row comes from (file digest, office, scanner,
    file path and position in the file), so ids are unique per row and equal on
    every run with the same batch time.
    """
    millis = F.lpad(F.lower(F.hex(F.unix_millis(F.lit(batch_time).cast("timestamp")))), 12, "0")
    h = F.sha2(F.concat_ws("|", *[F.coalesce(o.cast("string"), F.lit("")) for o in origin]), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 4, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(F.substring(millis, 1, 8), F.lit("-"), F.substring(millis, 9, 4), F.lit("-7"),
                    F.substring(h, 1, 3), F.lit("-"), variant, F.substring(h, 5, 3), F.lit("-"),
                    F.substring(h, 8, 12))
