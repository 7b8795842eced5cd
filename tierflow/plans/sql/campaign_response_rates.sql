-- Response rate per education and marital status as delivered.
SELECT Education, Marital_Status, count(*) AS customers, count(*) FILTER (WHERE Response = 1) AS responders,
       count(*) FILTER (WHERE Response = 1) / count(*) AS response_rate
FROM campaign_responses GROUP BY Education, Marital_Status
