-- Commits that move a group's position on a partition below its previous commit.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', "committed_at") AS "committed_at") FROM (
    SELECT group_id, topic, "partition", committed_at, committed_offset, previous_offset,
           previous_offset - committed_offset AS rewound_offsets
    FROM (
        SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                              ORDER BY committed_at, committed_offset) AS previous_offset
        FROM consumer_offsets
    ) WHERE committed_offset < previous_offset
)
