-- Divorced customers with graduation education who responded, without those columns.
SELECT * EXCLUDE (Education, Marital_Status, Response) FROM campaign_responses
WHERE Marital_Status = 'Divorced' AND Education = 'Graduation' AND Response = 1
