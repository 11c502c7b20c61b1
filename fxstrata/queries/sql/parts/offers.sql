-- uses: responses, contents_of_feed_pulls
SELECT arrival_seq, requested_base AS base_currency, quoted, codes
FROM responses JOIN contents_of_feed_pulls ON id = arrival_seq
