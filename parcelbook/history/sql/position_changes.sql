-- uses: position_elements
SELECT * EXCLUDE (sound) FROM position_elements
QUALIFY bool_and(sound) OVER (PARTITION BY response_id)
