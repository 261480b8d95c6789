-- uses: rider_states
SELECT * FROM rider_states
