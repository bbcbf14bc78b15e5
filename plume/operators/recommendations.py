"""Blogs for users, by how alike blogs are in who likes them.

``likes`` is a table of different (user, blog) rows. Blog likeness is the cosine of
the blogs' sets of users; a user's score for a blog is its likeness summed over the
user's blogs, a sparse product of the user table and the likeness table.

A popular blog is alike to nearly all others, so the product has about as many
entries as there are users times blogs. It is therefore made in blocks of users and
blogs, of which only the best entries of each user leave the task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from plume.operators.likes import pair_weights
from plume.operators.ranking import top_k_per_group

#: Users and rows of likeness, about, that a task multiplies.
USERS_PER_TASK = 50_000
PAIRS_PER_TASK = 2_000_000
#: Users with more blogs than this make no pairs of their own where the other users can do without.
LONG_LIST = 1_000


def blog_likeness(likes: DataFrame, min_users: int = 10) -> DataFrame:
    """Pairs of blogs with at least ``min_users`` common users, in both orders: blog, other, n_users (of blog), likeness.

    Blogs with fewer users are in no such pair and make none. The few users with
    the longest lists, fewer than ``min_users``, cannot make such a pair alone: they
    are only added to the pairs that other users make often enough.
    """
    counts = likes.groupBy("blog").agg(F.count("*").alias("n")).where(F.col("n") >= min_users)
    kept = likes.join(counts.select("blog"), "blog", "left_semi")
    longest = kept.groupBy("user").count().where(F.col("count") > LONG_LIST).orderBy(F.desc("count"), "user").limit(min_users - 1)
    readers = [r.user for r in longest.collect()]
    is_long = F.coalesce(F.col("user").isin(readers), F.lit(False))
    sets = kept.where(~is_long).groupBy("user").agg(F.collect_list("blog").alias("blogs"))
    pairs = pair_weights(sets, min_weight=min_users - len(readers))
    if readers:
        held = kept.where(is_long).groupBy("blog").agg(F.collect_list("user").alias("held"))
        for end in ("v1", "v2"):
            pairs = pairs.join(held.select(F.col("blog").alias(end), F.col("held").alias(f"held_{end}")), end, "left")
        common = F.when(F.col("held_v1").isNotNull() & F.col("held_v2").isNotNull(),
                        F.size(F.array_intersect("held_v1", "held_v2"))).otherwise(0)
        pairs = pairs.select("v1", "v2", (F.col("weight") + common).alias("weight")).where(F.col("weight") >= min_users)
    both = pairs.select(F.explode(F.array(*(F.struct(F.col(x).alias("blog"), F.col(y).alias("other"), "weight")
                                            for x, y in (("v1", "v2"), ("v2", "v1"))))).alias("p")).select("p.*")
    others = counts.select(F.col("blog").alias("other"), F.col("n").alias("n_other"))
    return both.join(counts, "blog").join(others, "other").select(
        "blog", "other", F.col("n").alias("n_users"),
        (F.col("weight") / F.sqrt(F.col("n").cast("double") * F.col("n_other"))).alias("likeness"))


def _best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function from the likes of some users and the likeness to some blogs to the ``k`` best of these blogs for each user."""

    def highest(scores: np.ndarray, n: int) -> np.ndarray:
        """Positions of the ``n`` highest scores above 0, highest first; equal ones in their order."""
        found = np.flatnonzero(scores > 0)
        if len(found) > n:
            last = np.partition(scores[found], len(found) - n)[len(found) - n]
            above = found[scores[found] > last]
            found = np.concatenate([above, found[scores[found] == last][:n - len(above)]])
        return found[np.lexsort((found, -scores[found]))]

    def best(likes: pa.Table, likeness: pa.Table) -> pa.Table:
        names = pc.unique(likeness["other"])
        names = names.take(pc.sort_indices(names))  # equal scores go by name
        blogs, users = pc.unique(likeness["blog"]), pc.unique(likes["user"])

        def places(column: pa.ChunkedArray, values: pa.Array) -> np.ndarray:
            return pc.fill_null(pc.index_in(column, value_set=values), -1).to_numpy()

        source = places(likeness["blog"], blogs)
        order = np.argsort(source, kind="stable")
        to, value = places(likeness["other"], names)[order], likeness["likeness"].to_numpy()[order]
        starts = np.searchsorted(source[order], np.arange(len(blogs) + 1))
        wide = np.diff(starts) > len(names) / 32

        user = places(likes["user"], users)
        order = np.argsort(user, kind="stable")
        ends = np.searchsorted(user[order], np.arange(len(users) + 1))
        held, own = places(likes["blog"], blogs)[order], places(likes["blog"], names)[order]

        # Users with the same widely alike blogs share the sum over these.
        alike = defaultdict(list)
        for u in range(len(users)):
            mine = np.sort(held[ends[u]:ends[u + 1]])
            mine = mine[mine >= 0]
            if len(mine):
                few = mine[~wide[mine]]
                alike[mine[wide[mine]].tobytes()].append((u, few, int((starts[few + 1] - starts[few]).sum())))

        out, seen, added = [], np.zeros(len(names), bool), np.zeros(len(names))
        for key, members in alike.items():
            shared = np.zeros(len(names))
            for b in np.frombuffer(key, held.dtype):
                shared[to[starts[b]:starts[b + 1]]] += value[starts[b]:starts[b + 1]]
            rounded = np.round(shared, 9)
            first = highest(rounded, k + max(n + ends[u + 1] - ends[u] for u, _, n in members)) if key else np.zeros(0, int)
            for u, few, n in members:
                for b in few:
                    added[to[starts[b]:starts[b + 1]]] += value[starts[b]:starts[b + 1]]
                touched = np.unique(np.concatenate([to[starts[b]:starts[b + 1]] for b in few])) if n else np.zeros(0, int)
                mine = own[ends[u]:ends[u + 1]]
                mine = mine[mine >= 0]
                seen[mine] = True
                changed = touched[~seen[touched]]
                seen[touched] = True
                rest = first[:k + n + len(mine)]
                rest = rest[~seen[rest]][:k]
                found = np.concatenate([changed, rest])
                scores = np.concatenate([np.round(shared[changed] + added[changed], 9), rounded[rest]])
                top = np.lexsort((found, -scores))[:k]
                top = top[scores[top] > 0]
                out.append((np.full(len(top), u), found[top], scores[top]))
                seen[mine] = seen[touched] = False
                added[touched] = 0
        u, found, scores = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"user": users.take(pa.array(u)), "blog": names.take(pa.array(found)), "score": scores})

    return best


def recommend(likes: DataFrame, likeness: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` blogs with the highest scores above 0 that each user does not have: user, rank, blog, score.

    Scores are rounded to 9 decimals; ties go to the smaller name.
    """
    n_users, n_pairs = likes.select("user").distinct().count(), likeness.count()
    rows, columns = n_users // USERS_PER_TASK + 1, n_pairs // PAIRS_PER_TASK + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    users = likes.select("user", "blog", F.pmod(F.xxhash64("user"), F.lit(rows)).cast("int").alias("row"), every(columns).alias("column"))
    pairs = likeness.select("blog", "other", "likeness", F.pmod(F.xxhash64("other"), F.lit(columns)).cast("int").alias("column"),
                            every(rows).alias("row"))
    tasks = 4 * rows * columns  # so that two blocks seldom meet in one
    users, pairs = (x.repartition(tasks, "row", "column").groupBy("row", "column") for x in (users, pairs))
    best = users.cogroup(pairs).applyInArrow(
        _best_of_block(k), "user string, blog string, score double")
    return top_k_per_group(best, ["user"], [F.col("score").desc(), F.col("blog").asc()], k).select("user", "rank", "blog", "score")
