-- Registered customers, buyers and revenue of each state that a saved selection lets pass.
-- uses: state_breakdown_per_slicer
SELECT * EXCLUDE (order_count) FROM state_breakdown_per_slicer
