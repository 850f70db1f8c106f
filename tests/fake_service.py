"""A made-up gauge service for tests: answers every request with one invented reading."""

from __future__ import annotations

import json
import os


def fetch(url: str, params: dict[str, str], timeout: float) -> tuple[int, str]:
    if params["stateCd"] == "XX":
        return 503, "<html>unavailable</html>"
    point = {"value": "42.0", "dateTime": params["startDT"] + ("" if "T" in params["startDT"] else "T00:00:00.000")}
    series = {"sourceInfo": {"siteName": f"FAKE {params['stateCd']}", "siteCode": [{"value": "00000001"}]},
              "values": [{"value": [point]}]}
    return 200, json.dumps({"value": {"timeSeries": [series]}})


def fetch_sites(url: str, params: dict[str, str], timeout: float) -> tuple[int, str]:
    """Answers a request for gauges with their ids."""
    return 200, params["sites"]


def fetch_listed(url: str, params: dict[str, str], timeout: float) -> tuple[int, str]:
    """Lists 250 made-up gauges for a state and answers a request for some of them with their ids."""
    if params["format"] != "rdb":
        return fetch_sites(url, params, timeout)
    if params["stateCd"] == "XX":
        return 503, "<html>unavailable</html>"
    return 200, "# A list\nagency_cd\tsite_no\tstation_nm\n5s\t15s\t50s\n" + "".join(f"USGS\t{n:08d}\tFAKE\n" for n in range(250))


def fetch_flaky(url: str, params: dict[str, str], timeout: float) -> tuple[int, str]:
    """Logs each request as a file in the folder ``url``; the first for a window that starts at an odd hour fails."""
    window = params["startDT"].replace(":", "")
    asked = sum(name.startswith(window) for name in os.listdir(url))
    open(os.path.join(url, f"{window}-{asked}"), "x").close()
    if not asked and int(params["startDT"][11:13]) % 2:
        return 503, "<html>busy</html>"
    return fetch(url, params, timeout)
