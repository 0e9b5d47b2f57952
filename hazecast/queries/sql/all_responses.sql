SELECT 'weather' AS feed, * FROM {response_documents of weather_responses}
UNION ALL
SELECT 'pollution', * FROM {response_documents of pollution_responses}
