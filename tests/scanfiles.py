"""Build small ``scan_files`` tables in tests."""

from __future__ import annotations

import datetime as dt

from exposure_lake.schema import SCAN_FILES

LANDED = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def nmap_doc(hosts: str, start: str | None = "1704888903", prolog: str = "", root: str = "nmaprun") -> str:
    start_attr = f' start="{start}"' if start is not None else ""
    return (f'<?xml version="1.0"?>\n{prolog}<{root} scanner="nmap"{start_attr} version="7.94">'
            f"{hosts}</{root}>")


def host(addresses: list[tuple[str, str]], ports: str, hostname: str | None = None) -> str:
    addr = "".join(f'<address addr="{a}" addrtype="{t}"/>' for a, t in addresses)
    names = f'<hostnames><hostname name="{hostname}"/></hostnames>' if hostname else ""
    return f"<host>{addr}{names}<ports>{ports}</ports></host>"


def port(portid: str, state: str | None = "open", proto: str = "tcp", service: str | None = None) -> str:
    st = f'<state state="{state}"/>' if state is not None else ""
    return f'<port protocol="{proto}" portid="{portid}">{st}{service or ""}</port>'


def files_df(spark, rows: list[tuple]):
    """Rows of (file_id, path, office_id, scanner_type, content str|bytes|None)."""
    data = []
    for file_id, path, office, stype, content in rows:
        raw = content.encode() if isinstance(content, str) else content
        data.append((file_id, path, office, "scanner-1", stype, LANDED, len(raw or b""), raw))
    return spark.createDataFrame(data, SCAN_FILES)
