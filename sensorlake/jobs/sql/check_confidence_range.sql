SELECT detection_id, confidence_score FROM fact WHERE confidence_score < 0 OR confidence_score > 1
