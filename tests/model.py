"""A small plain-Python model of what the queries return, used as the brute-force check in tests.

It processes rows one at a time with the standard library only, independently
of the Spark expressions, so agreement between the two is meaningful.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import re
import unicodedata

PLATFORMS = ("facebook", "tiktok", "youtube")
AS_OF = dt.datetime(2024, 7, 1)


class DuplicateKey(ValueError):
    pass


def _no_dupes(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise DuplicateKey(k)
        out[k] = v
    return out


def parse_json(text):
    """(ok, value): strict JSON with duplicate keys rejected."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_reject)
    except (ValueError, DuplicateKey, RecursionError):
        return False, None


def _reject(name):
    raise ValueError(name)


def jtext(v):
    """A JSON value as text: strings themselves, others as JSON, None for null."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


# ---------------------------------------------------------------- messages

B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$")


def iso_instant(text):
    if text is None or not ISO.match(text):
        return None
    t = text.replace("Z", "+00:00")
    m = re.match(r"^(.*[T].*?)([+-][0-9]{2})([0-9]{2})$", t)
    if m and ":" not in t[-5:]:
        t = m.group(1) + m.group(2) + ":" + m.group(3)
    frac = re.search(r"\.([0-9]+)", t)
    if frac and len(frac.group(1)) > 6:
        t = t.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def first_deliveries(messages):
    best = {}
    for m in messages:
        key = (m["delivery_attempt"], m["publish_time"], m["data"] is not None, m["data"] or "")
        cur = best.get(m["message_id"])
        if cur is None or key < cur[0]:
            best[m["message_id"]] = (key, m)
    return [v[1] for v in best.values()]


def decode(m):
    out = {"message_id": m["message_id"], "publish_time": m["publish_time"], "event_type": None, "crawl_id": None,
           "snapshot_id": None, "gcs_path": None, "platform": None, "competitor": None, "brand": None,
           "category": None, "crawl_date": None, "has_inline_posts": None, "reject_reason": None, "payload": None}
    data = m["data"]
    if data is None or data == "":
        out["reject_reason"] = "no_data"
        return out
    if not B64.match(data):
        out["reject_reason"] = "bad_base64"
        return out
    try:
        raw = base64.b64decode(data, validate=True)
    except binascii.Error:
        out["reject_reason"] = "bad_base64"
        return out
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        out["reject_reason"] = "bad_utf8"
        return out
    ok, p = parse_json(text)
    if not ok or not isinstance(p, dict):
        out["reject_reason"] = "bad_json"
        return out
    out["payload"] = p
    body = p.get("data")
    out["event_type"] = jtext(p.get("event_type"))
    if isinstance(body, dict):
        for c in ("crawl_id", "snapshot_id", "gcs_path", "competitor", "brand", "category"):
            out[c] = jtext(body.get(c))
        plat = jtext(body.get("platform"))
        out["platform"] = plat.strip().lower() if plat is not None else None
    out["crawl_date"] = iso_instant(jtext(p.get("timestamp")))
    out["has_inline_posts"] = isinstance(body, dict) and isinstance(body.get("posts"), list)
    if not isinstance(body, dict) or not body:
        out["reject_reason"] = "empty_data"
    elif not out["crawl_id"]:
        out["reject_reason"] = "missing_crawl_id"
    elif not out["snapshot_id"]:
        out["reject_reason"] = "missing_snapshot_id"
    elif not out["gcs_path"]:
        out["reject_reason"] = "missing_path"
    return out


def accepted_crawls(messages):
    decoded = [decode(m) for m in first_deliveries(messages)]
    best = {}
    for d in decoded:
        if d["reject_reason"] is not None:
            continue
        key = (d["publish_time"], d["message_id"])
        cur = best.get(d["crawl_id"])
        if cur is None or key < cur[0]:
            best[d["crawl_id"]] = (key, d)
    return {k: v[1] for k, v in best.items()}


# ---------------------------------------------------------------- snapshot lines

def line_elements(line):
    """(kind, elements) of one snapshot line."""
    ok, v = parse_json(line)
    if not ok:
        return "bad_json", []
    if isinstance(v, list):
        return "array", v
    if isinstance(v, dict):
        if "posts" in v:
            return "object", v["posts"] if isinstance(v["posts"], list) else []
        if "data" in v:
            return "object", v["data"] if isinstance(v["data"], list) else []
        return "object", [v]
    return "scalar", []


def snapshot_posts(lines):
    for path, line_no, line in lines:
        _, elems = line_elements(line)
        for i, e in enumerate(elems):
            if isinstance(e, dict):
                yield path, line_no, i, e


def crawl_posts(messages, lines):
    """(crawl, key, post) for posts of accepted crawls."""
    crawls = accepted_crawls(messages)
    by_path = {}
    for c in crawls.values():
        by_path.setdefault(c["gcs_path"], []).append(c)
    for path, ln, i, post in snapshot_posts(lines):
        for c in by_path.get(path, []):
            yield c, (path, ln, i), post


# ---------------------------------------------------------------- value helpers

def is_ws(ch):
    return ch.isspace()


def collapse(s):
    if s is None:
        return ""
    out = []
    prev_ws = False
    for ch in s:
        if is_ws(ch):
            if not prev_ws:
                out.append(" ")
            prev_ws = True
        else:
            out.append(ch)
            prev_ws = False
    return "".join(out).strip(" ")


KEEP = set(" .!?,;:-()[]{}\"'@#_")


def clean(s):
    c = collapse(s)
    kept = "".join(ch for ch in c if ch in KEEP or unicodedata.category(ch)[0] in ("L", "N"))
    return collapse(kept)


def truncate(s, n):
    if s is not None and len(s) > n:
        return s[:n] + "..."
    return s


INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def safe_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else 0
    if isinstance(v, float):
        return int(v) if abs(v) < 2**63 else 0
    if isinstance(v, str) and INT_TEXT.match(v):
        n = int(v.strip())
        return n if -2**63 <= n < 2**63 else 0
    return 0


def safe_float(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return 0.0
    return 0.0


DATE_ONLY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def posted_at(text):
    if text is None:
        return None
    if "T" in text:
        return iso_instant(text)
    if re.match(r"^[0-9]+$", text):
        n = int(text)
        if n <= 253402300799:
            return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=n)
        return None
    if DATE_ONLY.match(text):
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d")
        except ValueError:
            return None
    return None


def upload_date(text):
    if text is None or text == "":
        return "unknown"
    head = text.split("T", 1)[0] if "T" in text else text[:10]
    if DATE_ONLY.match(head):
        try:
            dt.datetime.strptime(head, "%Y-%m-%d")
            return head
        except ValueError:
            return "unknown"
    return "unknown"


def upload_day(text):
    d = upload_date(text)
    return None if d == "unknown" else dt.date.fromisoformat(d)


def plain_tags(value):
    """Tags of a list of strings: without '#' in front, in lower case, trimmed, never empty."""
    strings = [v for v in value if isinstance(v, str)] if isinstance(value, list) else []
    return [tag for tag in (s.lstrip("#").lower().strip() for s in strings) if tag]


def named(value, *keys):
    """Names in a list that mixes strings with objects; an object has its name under the first of ``keys`` that it holds."""
    for element in value if isinstance(value, list) else []:
        match element:
            case str():
                yield element
            case dict() if keys_held := [key for key in keys if key in element]:
                if element[keys_held[0]] not in (None, ""):
                    yield jtext(element[keys_held[0]])


def json_to_string(v):
    return "" if v is None else jtext(v)


def address(v):
    if not isinstance(v, list):
        return ""
    for e in v:
        if isinstance(e, dict) and e.get("type") == "ADDRESS":
            if "value" not in e:
                return ""
            return jtext(e["value"])
    return ""


def get_path(post, dotted):
    """(present, value) of a dotted member path."""
    cur = post
    for k in dotted.split("."):
        if isinstance(cur, dict) and k in cur:
            cur = cur[k]
        else:
            return False, None
    return True, cur


# ---------------------------------------------------------------- field mapping

TRUE_TEXT = {"t", "true", "y", "yes", "1"}
FALSE_TEXT = {"f", "false", "n", "no", "0"}


def to_bool(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return v != 0
    if isinstance(v, str):
        t = v.strip().lower()
        return True if t in TRUE_TEXT else False if t in FALSE_TEXT else None
    return None


def to_str_array(v):
    if not isinstance(v, list):
        return None
    out = []
    for e in v:
        if isinstance(e, (dict, list)):
            return None
        out.append(jtext(e) if not isinstance(e, bool) else ("true" if e else "false"))
    return out


def step(name, value, raw):
    """Apply one preprocessing step; ``raw`` tells whether ``value`` is still a JSON value."""
    if name in ("clean_text", "clean_username", "remove_extra_whitespace"):
        fn = clean if name == "clean_text" else collapse
        if raw:
            if value is None:
                return fn("")
            return fn(value) if isinstance(value, str) else None
        return fn(value if value is not None else "")
    if name == "normalize_hashtags":
        return plain_tags(value)
    if name == "normalize_keywords":
        return [s.strip().lower() for s in value if isinstance(s, str) and s.strip()] if isinstance(value, list) else []
    if name == "extract_hashtag_names":
        return [name.lstrip("#").lower() for name in named(value, "name", "text")]
    if name == "extract_mention_names":
        return [name.lstrip("@") for name in named(value, "username", "name")]
    if name == "parse_iso_timestamp":
        return posted_at(jtext(value) if raw else value)
    if name == "extract_date_only":
        return upload_day(jtext(value) if raw else value)
    if name == "safe_int":
        return safe_int(value)
    if name == "safe_float":
        return safe_float(value)
    if name == "json_to_string":
        return json_to_string(value)
    if name == "extract_address_from_about":
        return address(value)
    raise KeyError(name)


def passes(rule, value, raw):
    if value is None:
        return False
    text = value if isinstance(value, str) else None
    if rule == "non_empty_string":
        return text is not None and "".join(ch for ch in text if not is_ws(ch)) != ""
    if rule == "url_format":
        return text is not None and (text.startswith("http://") or text.startswith("https://"))
    if rule == "email_format":
        return text is not None and "@" in text and "." in text
    return True


def convert(value, raw, type_):
    if not raw:
        return value
    if type_ in ("STRING", "JSON"):
        return jtext(value)
    if type_ == "BOOL":
        return to_bool(value)
    if type_ == "ARRAY<STRING>":
        return to_str_array(value)
    if type_ == "INT64":
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if type_ == "FLOAT64":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    return value


def map_field(rule, post):
    _, value = get_path(post, rule.source)
    raw = True
    for s in rule.steps:
        value = step(s, value, raw)
        raw = False
    ok = passes(rule.validation, value, raw) if rule.validation else True
    out = convert(value, raw, rule.type) if ok else rule.default
    if rule.max_length and isinstance(out, str):
        out = truncate(out, rule.max_length)
    return out


def attachment_scan(atts, wanted):
    if not isinstance(atts, list):
        return False
    for a in atts:
        if not isinstance(a, dict):
            return False
        t = a.get("type", "")
        if not isinstance(t, str):
            return False
        if t.lower() in wanted:
            return True
    return False


def present(v):
    return v is not None and v != ""


def tokens(text):
    out, cur = [], []
    for ch in text or "":
        if unicodedata.category(ch).startswith("L"):
            cur.append(ch)
        elif cur:
            out.append("".join(cur).lower())
            cur = []
    if cur:
        out.append("".join(cur).lower())
    return out


def lexicon_score(text, lexicon):
    """(language, hits, sentiment, scored) of a body against {word: (lang, polarity)}."""
    hits, pol = {}, []
    for t in tokens(text):
        if t in lexicon:
            lang, p = lexicon[t]
            hits[lang] = hits.get(lang, 0) + 1
            if p != 0:
                pol.append(p)
    if not hits:
        return "unknown", 0, 0.0, 0
    best = sorted(hits.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    return best[0], best[1], (sum(pol) / len(pol) if pol else 0.0), len(pol)


def duration_seconds(text):
    if text is None:
        return 0
    m = re.match(r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?$", text)
    if m and text != "PT":
        return sum(int(g or 0) * f for g, f in zip(m.groups(), (3600, 60, 1)))
    m = re.match(r"^([0-9]+):([0-9]+)$", text)
    if m:
        return int(m.group(1)) * 60 + int(m.group(2))
    m = re.match(r"^([0-9]+):([0-9]+):([0-9]+)$", text)
    if m:
        return int(m.group(1)) * 3600 + int(m.group(2)) * 60 + int(m.group(3))
    return 0


def map_post(spec, crawl, post, lexicon=None):
    row = {}
    for rule in spec.fields:
        if rule.target not in row:
            row[rule.target] = map_field(rule, post)
    for a, s in spec.aliases.items():
        row.setdefault(a, row[s])
    _, pid = get_path(post, spec.id_source)
    row["id"] = f"{jtext(pid) if pid is not None else ''}_{crawl['crawl_id']}"
    for c in ("crawl_id", "snapshot_id", "platform", "competitor", "brand", "category", "crawl_date"):
        row[c] = crawl[c]
    g = row.get

    def n(c):
        return g(c) or 0

    p = spec.platform
    atts = get_path(post, "attachments")[1]
    if p == "facebook":
        row["total_reactions"] = n("likes")
        row["media_count"] = len(atts) if isinstance(atts, list) else 0
        row["has_video"] = attachment_scan(atts, ("video",))
        row["has_image"] = attachment_scan(atts, ("photo", "image"))
        body = next((g(c) for c in ("post_content", "description") if present(g(c))), None)
        row["text_length"] = len(body) if body else 0
        row["data_quality_score"] = (4 * present(g("post_content")) + 2 * (n("likes") > 0 or n("comments") > 0)
                                     + 2 * (n("media_count") > 0) + present(g("page_name"))
                                     + (g("date_posted") is not None)) / 10
    elif p == "tiktok":
        total = n("digg_count") + n("comment_count") + n("share_count")
        row["total_engagement"] = total
        row["engagement_rate"] = total / g("play_count") if n("play_count") > 0 else 0.0
        row["has_music"] = present(g("music_id")) or present(g("music_title"))
        w, h = n("video_width"), n("video_height")
        if w > 0 and h > 0:
            r = w / h
            row["video_aspect_ratio"] = ("9:16" if 0.55 <= r <= 0.58 else "16:9" if 1.75 <= r <= 1.80
                                         else "1:1" if 0.98 <= r <= 1.02 else f"{w}:{h}")
        else:
            row["video_aspect_ratio"] = "unknown"
        row["hashtag_count"] = len(g("hashtags") or [])
        row["data_quality_score"] = (3 * present(g("description")) + 3 * (n("digg_count") > 0 or n("comment_count") > 0)
                                     + 2 * (present(g("video_url")) and n("duration_seconds") != 0)
                                     + present(g("author_name")) + (g("date_posted") is not None)) / 10
    else:
        total = n("like_count") + n("comment_count")
        row["total_engagement"] = total
        row["engagement_rate"] = total / g("view_count") if n("view_count") > 0 else 0.0
        row["duration_seconds"] = duration_seconds(g("duration"))
        row["is_short"] = 0 < row["duration_seconds"] <= 60
        body = next((g(c) for c in ("post_content", "description") if present(g(c))), None)
        row["text_length"] = len(body) if body else 0
        row["title_length"] = len(g("title")) if g("title") else 0
        row["data_quality_score"] = (2 * present(g("title")) + 2 * present(g("description"))
                                     + 2.5 * (n("like_count") > 0 and n("view_count") > 0)
                                     + 1.5 * (present(g("thumbnail_url")) and present(g("duration")))
                                     + present(g("channel_name")) + (g("published_at") is not None)) / 10
    if lexicon is not None and p in ("facebook", "youtube"):
        body = next((g(c) for c in ("post_content", "description") if present(g(c))), None)
        lang, hits, sent, scored = lexicon_score(body, lexicon)
        row.update(language=lang, hits=hits, sentiment_score=sent, scored_tokens=scored)
    return row


# ---------------------------------------------------------------- media

def ptext(post, path):
    ok, v = get_path(post, path)
    t = jtext(v) if ok else None
    return t if t else None


def media_items(platform, post):
    """[(type, media_id, url, thumbnail_url, duration)] of a raw post."""
    items = []
    if platform == "facebook":
        atts = get_path(post, "attachments")[1]
        for i, a in enumerate(atts if isinstance(atts, list) else []):
            if not isinstance(a, dict):
                continue
            mid = jtext(a.get("id")) if a.get("id") is not None else f"fb_attach_{i}"
            vurl, url = ptext(a, "video_url"), ptext(a, "url")
            kind = (jtext(a.get("type")) or "").lower() if a.get("type") is not None else None
            if vurl:
                length = a.get("video_length")
                d = None
                if isinstance(length, (int, float)) and not isinstance(length, bool):
                    d = float(length) / 1000.0
                elif isinstance(length, bool):
                    d = float(length) / 1000.0
                elif isinstance(length, str):
                    try:
                        d = float(length.strip()) / 1000.0
                    except ValueError:
                        d = None
                items.append(("video", mid, vurl, jtext(a.get("url")), d))
            elif kind in ("photo", "image") and url:
                items.append(("image", mid, url, None, None))
        logo, image = ptext(post, "page_logo"), ptext(post, "post_image")
        if logo:
            items.append(("profile_image", "page_logo", logo, None, None))
        if image:
            items.append(("image", "post_featured_image", image, None, None))
    elif platform == "tiktok":
        vid = jtext(get_path(post, "id")[1]) if get_path(post, "id")[1] is not None else "unknown"
        author = get_path(post, "authorMeta.id")[1]
        author = jtext(author) if author is not None else "unknown"
        video = ptext(post, "webVideoUrl") or ptext(post, "video_url")
        cover = ptext(post, "videoMeta.coverUrl") or ptext(post, "videoMeta.cover")
        avatar = ptext(post, "authorMeta.avatar")
        if video:
            items.append(("video", vid, video, None, float(safe_int(get_path(post, "videoMeta.duration")[1]))))
        if cover:
            items.append(("thumbnail", vid + "_cover", cover, None, None))
        if avatar:
            items.append(("profile_image", author + "_avatar", avatar, None, None))
    elif platform == "youtube":
        vid = ptext(post, "id") or ptext(post, "video_id") or "unknown"
        ch = get_path(post, "channelId")[1]
        ch = jtext(ch) if ch is not None else "unknown"
        video = ptext(post, "url") or ptext(post, "video_url")
        thumb = ptext(post, "thumbnailUrl") or ptext(post, "thumbnail")
        avatar = ptext(post, "channelAvatarUrl") or ptext(post, "channel_metadata.avatar_url")
        banner = ptext(post, "channelBannerUrl") or ptext(post, "channel_metadata.banner_url")
        dur = get_path(post, "duration")[1]
        if video:
            items.append(("video", vid, video, None, float(duration_seconds(jtext(dur)))))
        if thumb:
            items.append(("thumbnail", vid + "_thumbnail", thumb, None, None))
        if avatar:
            items.append(("profile_image", ch + "_avatar", avatar, None, None))
        if banner:
            items.append(("banner_image", ch + "_banner", banner, None, None))
    return items


def media_post_id(platform, post):
    if platform == "facebook":
        return ptext(post, "post_id") or ptext(post, "id")
    if platform == "tiktok":
        v = get_path(post, "id")[1]
        return jtext(v) if v is not None else None
    return ptext(post, "id") or ptext(post, "video_id")


# ---------------------------------------------------------------- media status fold

def fold_status(tracked, updates):
    """{media_id: state} from tracked {media_id: detection_timestamp} and status update rows."""
    by_id = {}
    seen = set()
    for u in updates:
        if u["update_id"] in seen:
            continue
        seen.add(u["update_id"])
        by_id.setdefault(u["media_id"], []).append(u)
    out = {}
    for mid, det in tracked.items():
        s = {"status": "detected", "detection_timestamp": det, "processing_start_timestamp": None,
             "processing_end_timestamp": None, "last_status_update": det, "retry_count": 0, "error_message": None,
             "file_size": None, "storage_path": None}
        for u in sorted(by_id.get(mid, []), key=lambda u: (u["ts"], u["seq"], u["update_id"])):
            s["status"] = u["status"]
            s["last_status_update"] = u["ts"]
            if u["status"] == "processing":
                s["processing_start_timestamp"] = u["ts"]
            if u["status"] in ("completed", "failed"):
                s["processing_end_timestamp"] = u["ts"]
            if u["status"] == "failed":
                s["retry_count"] += 1
                if u["error_message"] is not None:
                    s["error_message"] = u["error_message"]
            if u["processing_metadata"] is not None:
                s["file_size"] = u["processing_metadata"]["file_size"]
                s["storage_path"] = u["processing_metadata"]["storage_path"]
        out[mid] = s
    return out


# ---------------------------------------------------------------- raw-schema profiling

def detected_platform(post):
    keys = set(post)
    for name, need in (("facebook", ("post_id", "url", "date_posted")), ("tiktok", ("id", "webVideoUrl", "createTimeISO")),
                       ("youtube", ("id", "url", "title", "channelId"))):
        if all(k in keys for k in need):
            return name
    return "unknown"


def walk(obj, prefix=""):
    """(path, value, is_path) for every node of a JSON object."""
    for k, v in obj.items():
        q = k if prefix == "" else f"{prefix}.{k}"
        if isinstance(v, dict):
            if v:
                yield from walk(v, q)
            yield q, v, False
        elif isinstance(v, list) and v and isinstance(v[0], dict):
            yield q, v, True
            yield from walk(v[0], q + "[0]")
        else:
            yield q, v, True


def kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    if isinstance(v, dict):
        return "object"
    return None


def non_empty(v):
    return v is not None and v != "" and v != []
