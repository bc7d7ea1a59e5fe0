-- uses: marking_elements
SELECT * EXCLUDE (sound) FROM marking_elements
QUALIFY bool_and(sound) OVER (PARTITION BY response_id)
