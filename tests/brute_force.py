"""Brute-force, one-row-at-a-time versions of the rules, used to check the Spark jobs."""

from __future__ import annotations

import base64
import binascii
import json
import re

_DECODER = json.JSONDecoder(parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def parse_object(text):
    """The JSON object in ``text`` (trailing text ignored), or None when it is not one object."""
    if text is None:
        return None
    try:
        obj, _ = _DECODER.raw_decode(text.lstrip(" \t\r\n"))
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def classify(text):
    """(reject_reason, source_ip) for one raw audit record."""
    obj = parse_object(text)
    if obj is None:
        return "malformed", None
    detail = obj.get("detail")
    if not isinstance(detail, dict) or detail.get("sourceIPAddress") is None:
        return "missing_ip", None
    return None, as_text(detail["sourceIPAddress"])


_B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")


def decode(data):
    if data is None or not isinstance(data, str) or not _B64.match(data):
        return None, "bad_base64"
    try:
        raw = base64.b64decode(data, validate=True)
    except binascii.Error:
        return None, "bad_base64"
    try:
        return raw.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "bad_utf8"


def event_fields(text):
    """The fields the profiling jobs read from one raw record, or None when it is not a valid event."""
    obj = parse_object(text)
    if obj is None:
        return None
    detail = obj.get("detail")
    if not isinstance(detail, dict) or detail.get("sourceIPAddress") is None:
        return None
    ident = detail.get("userIdentity")
    ident = ident if isinstance(ident, dict) else {}
    return {
        "source_ip": as_text(detail["sourceIPAddress"]),
        "event_name": as_text(detail.get("eventName")),
        "account": as_text(obj.get("account")),
        "user_agent": as_text(detail.get("userAgent")),
        "read_only": detail.get("readOnly") is True,
        "event_time": detail.get("eventTime") if isinstance(detail.get("eventTime"), str) else None,
        "access_key_id": ident.get("accessKeyId") if isinstance(ident.get("accessKeyId"), str) else None,
    }
