SELECT min(detected_at) AS min_detected_at, max(detected_at) AS max_detected_at FROM fact
