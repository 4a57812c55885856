-- uses: latest_negative_feedback
SELECT uuid, created_at FROM latest_negative_feedback
