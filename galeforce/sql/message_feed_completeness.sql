-- Per message partition: rows, distinct sequence numbers, replayed copies (rows beyond the first of each
-- sequence number), first and last sequence number, and the numbers from 0 to the last that never arrived.
SELECT partitionId, count(*) AS messages, count(DISTINCT sequenceNumber) AS distinct_messages,
       count(*) - count(DISTINCT sequenceNumber) AS replayed_copies,
       min(sequenceNumber) AS first_sequence, max(sequenceNumber) AS last_sequence,
       max(sequenceNumber) + 1 - count(DISTINCT sequenceNumber) AS missing_sequences
FROM telemetry_messages GROUP BY partitionId
