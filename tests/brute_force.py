"""Plain-Python statement of frame acceptance and vessel fusion, for tests.

Slow and single-machine on purpose: it restates the rules directly so the
Spark jobs can be checked against it on small tables.
"""

from __future__ import annotations

import json
import math

KEPT_TYPES = {"PositionReport", "ShipStaticData", "StandardClassBPositionReport"}


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _ident(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)) and math.isfinite(v) and v == int(v):
        return int(v) or None
    return None


def classify(value: str):
    """(reason, message_type, payload, key) of one frame text."""
    try:
        obj = json.loads(value)
    except (ValueError, TypeError):
        return "invalid_json", None, None, None
    if not isinstance(obj, dict):
        return "invalid_json", None, None, None
    mt = obj.get("MessageType")
    if not isinstance(mt, str):
        return "missing_type", None, None, None
    msgs = obj.get("Message")
    payload = msgs.get(mt) if isinstance(msgs, dict) else None
    if not isinstance(payload, dict) or not payload:
        return "missing_payload", mt, None, None
    if mt not in KEPT_TYPES:
        return "dropped_type", mt, None, None
    lat, lon = payload.get("Latitude"), payload.get("Longitude")
    if _is_number(lat) and _is_number(lon) and not (-90 <= lat <= 90 and -180 <= lon <= 180):
        return "outside_boxes", mt, None, None
    key = _ident(payload.get("UserID")) or _ident(payload.get("UserIdentifier"))
    if key is None:
        return "missing_key", mt, None, None
    return None, mt, payload, key


def fuse(frames):
    """Running states: {seq: (user_id, message_type, state dict)} over (seq, value) rows."""
    seen = {}
    for seq, value in frames:
        if seq not in seen:
            seen[seq] = value
    states, out = {}, {}
    for seq in sorted(seen):
        reason, mt, payload, key = classify(seen[seq])
        if reason is not None:
            continue
        state = states.setdefault(key, {})
        state.update(payload)
        state["UserID"] = key
        out[seq] = (key, mt, json.loads(json.dumps(state)))
    return out
