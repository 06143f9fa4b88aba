c AS (SELECT l.label, (SELECT COUNT(*) FROM train t WHERE t.label = l.label) AS "rows"
      FROM (VALUES (TRUE), (FALSE)) l(label))
SELECT label, "rows", "rows" / (SELECT SUM("rows") FROM c) AS share,
       "rows" = (SELECT MAX("rows") FROM c) AS majority FROM c
