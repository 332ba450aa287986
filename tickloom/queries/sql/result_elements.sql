-- One row per element of the results array in each JSON body of the table `responses`.
SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS element_no
FROM (
    SELECT DISTINCT * EXCLUDE (body),
           CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS elements
    FROM responses
)
