"""A plain-Python restatement of response validation, used to test the Spark version.

It walks each body with the standard json module, one row at a time, so it is only fit
for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DATE_RE = re.compile(r"^([0-9]{1,2}) (%s), ([0-9]{4})$" % "|".join(MONTHS))


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _str(v):
    return v if isinstance(v, str) else None


def _int(v, bits=64):
    if _is_int(v) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


def _bool(v):
    return v if isinstance(v, bool) else None


def _obj(v):
    return v if isinstance(v, dict) else {}


def _date(text):
    m = DATE_RE.match(text) if isinstance(text, str) else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), MONTHS.index(m.group(2)) + 1, int(m.group(1)))
    except ValueError:
        return None


def _descriptions(node):
    if not isinstance(node, list):
        return []
    return [item["description"] for item in node if isinstance(item, dict) and "description" in item]


def classify(app_id, body):
    """(reason or None, data dict or None)."""
    if body is None or re.fullmatch(r"\s*", body):
        return "no_body", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "bad_json", None
    entry = doc.get(str(app_id)) if isinstance(doc, dict) else None
    data = entry.get("data") if isinstance(entry, dict) else None
    if not isinstance(data, dict):
        return "no_data", None
    pubs = data.get("publishers")
    if not (isinstance(data.get("type"), str) and isinstance(data.get("name"), str)
            and isinstance(pubs, list) and all(isinstance(p, str) for p in pubs)):
        return "bad_required", None
    for key in ("categories", "genres"):
        if not all(isinstance(d, str) for d in _descriptions(data.get(key))):
            return "bad_tag", None
    return None, data


def typed(app_id, fetched_at, data):
    """The typed catalog row for an accepted response."""
    def str_list(v):
        return list(v) if isinstance(v, list) and all(isinstance(x, str) for x in v) else None

    dlc = data.get("dlc")
    fullgame, pc = _obj(data.get("fullgame")), _obj(data.get("pc_requirements"))
    platforms = _obj(data.get("platforms"))
    return (
        app_id, fetched_at, _str(data.get("type")), _str(data.get("name")),
        _int(data.get("required_age"), 32), _str(data.get("controller_support")),
        list(dlc) if isinstance(dlc, list) and all(_int(x) is not None for x in dlc) else None,
        _str(data.get("short_description")), _int(fullgame.get("appid")), _str(fullgame.get("name")),
        _str(data.get("supported_languages")), _str(data.get("header_image")),
        _str(data.get("website")), _str(pc.get("minimum")), _str(pc.get("recommended")),
        str_list(data.get("developers")), str_list(data.get("publishers")),
        _str(_obj(data.get("demos")).get("appid")),
        _str(_obj(data.get("price_overview")).get("final_formatted")),
        _bool(platforms.get("windows")), _bool(platforms.get("mac")), _bool(platforms.get("linux")),
        _int(_obj(data.get("metacritic")).get("score"), 32),
        _int(_obj(data.get("achievements")).get("total"), 32),
        _date(_str(_obj(data.get("release_date")).get("date"))),
        _str(data.get("drm_notice")),
        _descriptions(data.get("categories")), _descriptions(data.get("genres")),
    )
