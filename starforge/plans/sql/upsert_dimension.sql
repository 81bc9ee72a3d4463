-- Type-1 upsert: updated stored rows plus new rows with continued keys.
SELECT * FROM @include(scd1_update) AS u
UNION ALL
SELECT * FROM @include(continue_surrogates) AS c
