-- One detector's threshold sweep.
-- needs: threshold_calibration
SELECT * FROM calibration WHERE archetype = 'IMPOSSIBLE_TRAVEL'
