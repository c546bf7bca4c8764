"""Hand-written messages that exercise every splitting, hashing, overwrite and parsing rule.

All messages, traces and dates here are made up for the tests; some are malformed on purpose.
"""

GOLDEN_MESSAGES = [
    (1, "[2024-01-01 09:30:39,835] ERROR boom\n"),
    (2, "[2024-01-01 09:30:40,000] ERROR boom\r\n"),  # overwritten by 3; its body stays
    (3, "[2024-01-01 09:30:40,000] ERROR boom"),  # same date as 2; line endings change the hash
    (4, "[2024-01-01 10:00:00,000] ERROR Aa"),  # body overwritten by 5
    (5, "[2024-01-01 10:00:01,000] ERROR BB"),  # same fingerprint as 4
    (6, "[2024-01-01 12:05:00,000] ERROR a[0] b"),  # second bracket stays in the body; sorts first
    (7, "[2024-01-01 13:05:00,000] ERROR boom\n"),  # parses leniently, lookup misses
    (8, "[junk] ERROR boom"),  # stored, but not on the timeline
    (9, "2024-01-01 11:00:00,000] ERROR boom"),  # no opening bracket
    (10, "[2024-01-01 11:30:00,000]"),  # empty body
    (11, "no bracket"),  # malformed
    (12, None),  # malformed
    (13, "[2024-1-1 9:30:39,835] ERROR boom"),  # short fields; lookup finds the hash of 1
]

GOLDEN_DICTIONARY = {
    0: "",
    174742936: " ERROR BB",
    297446951: " ERROR boom\n",
    425237059: " ERROR boom",
    581929889: " ERROR a[0] b",
    630920992: " ERROR boom\r\n",
}

GOLDEN_TIMELINE = [
    "[2024-01-01 12:05:00,000] 581929889",
    "[2024-01-01 09:30:39,835] 297446951",
    "[2024-01-01 09:30:39,835] 297446951",
    "[2024-01-01 09:30:40,000] 425237059",
    "[2024-01-01 10:00:00,000] 174742936",
    "[2024-01-01 10:00:01,000] 174742936",
    "[2024-01-01 11:30:00,000] 0",
    "[2024-01-01 01:05:00,000] null",
]


def golden_frame(spark):
    return spark.createDataFrame(GOLDEN_MESSAGES, "seq bigint, message string")
