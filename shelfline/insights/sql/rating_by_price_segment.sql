-- uses: price_segments
SELECT price_segment, avg_rating FROM price_segments ORDER BY avg_rating DESC NULLS FIRST, price_segment
