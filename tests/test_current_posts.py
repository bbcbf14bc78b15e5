"""Posts as they are now, and found groups beside saved ones, against plain Python."""

import json
from collections import Counter, defaultdict

from plume.plans import colike, communities, documents
from plume.sources.readers import versions
from tests import brute_likes as bl


def parsed(text):
    """The value of a standard JSON text without repeated keys, or None."""
    try:
        return (json.loads(text, object_pairs_hook=bl._pairs_hook, parse_constant=bl._no_constants),)
    except ValueError:
        return None


def whole(x):
    if isinstance(x, str):
        x = x.strip(" ")
        x = int(x) if x.isascii() and x.lstrip("+-").isdigit() and len(x) - len(x.lstrip("+-")) < 2 else None
    ok = isinstance(x, (int, float)) and not isinstance(x, bool) and -2**63 <= int(x) < 2**63
    return int(x) if ok else 0


def brute_posts(docs, changes):
    posts, latest = {}, {}
    for row in sorted(docs, key=lambda r: r.doc_id):
        found = parsed(row.body)
        if found and isinstance(found[0], dict) and isinstance(found[0].get("post_id"), str):
            posts.setdefault(found[0]["post_id"], found[0])
    for c in changes:
        usable = c.field.replace("_", "a").isalpha() and c.field.isascii() and c.field.islower() or set(c.field) == {"_"}
        if usable and (c.value is None or parsed(c.value)):
            order = (c.changed_at, c.change_id)
            if (c.post_key, c.field) not in latest or order > latest[c.post_key, c.field][0]:
                latest[c.post_key, c.field] = order, c.value
    for (post, name), (_, value) in latest.items():
        if post in posts:
            posts[post] = {k: v for k, v in posts[post].items() if k != name} | ({} if value is None else {name: parsed(value)[0]})

    def of(kind, value):
        return value if isinstance(value, kind) and not (kind is int and isinstance(value, bool)) else None

    for post, d in posts.items():
        author, tags = of(dict, d.get("author")) or {}, of(list, d.get("tags"))
        yield (post, *(of(str, d.get(c)) for c in ("blog", "title", "published")),
               d["lang"] if d.get("lang") in ("en", "hu", "de", "es") else None, whole(d.get("notes")),
               of(bool, d.get("reblog")), of(bool, d.get("pinned")),
               None if tags is None else tuple(t for t in tags if isinstance(t, str)), of(str, author.get("name")), of(int, author.get("id")))


def plain(rows):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=repr)


def test_current_posts_match_plain_python(spark, sf001):
    docs, changes = (spark.read.parquet(f"{sf001}/{t}.parquet").collect() for t in ("post_docs", "post_changes"))
    assert plain(documents.current_posts(spark, sf001).collect()) == plain(brute_posts(docs, changes))


def test_a_stopped_run_leaves_the_last_version_valid(spark, sf0001, scratch):
    args = f"{sf0001}/post_docs.parquet", f"{sf0001}/post_changes.parquet", f"{scratch}/out"
    first = documents.current_posts_job(spark, *args)
    assert versions(spark, f"{scratch}/out/posts") == (0, 1)
    # A run that stopped while it wrote: files without a success marker.
    first.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/out/posts/version=000001")
    assert versions(spark, f"{scratch}/out/posts") == (0, 2)
    again = documents.current_posts_job(spark, *args)
    assert versions(spark, f"{scratch}/out/posts") == (2, 3) and plain(again.collect()) == plain(first.collect())
    reasons = {r.reason for r in spark.read.json(f"{scratch}/out/rejected_changes").collect()}
    assert "unknown_post" in reasons and spark.read.json(f"{scratch}/out/rejected_documents").count() > 0


def test_found_groups_beside_saved_ones(spark, sf001):
    rows = communities.compare_groupings(spark, sf001).collect()
    saved = {}
    for r in spark.read.parquet(f"{sf001}/blog_groups.parquet").orderBy("row_no").collect():
        saved.setdefault(r.vertex, r.community)
    held = defaultdict(Counter)
    for r in rows:
        assert r.saved == saved.get(r.blog)
        held[r.community].update([r.saved] if r.saved is not None else [])
    assert all(r.matched == min(held[r.community], key=lambda s: (-held[r.community][s], s), default=None) for r in rows)
    edges = colike.colike_edges(spark, sf001).collect()
    assert {r.blog for r in rows} == {b for e in edges for b in (e.v1, e.v2)} and len(rows) == len({r.blog for r in rows})
