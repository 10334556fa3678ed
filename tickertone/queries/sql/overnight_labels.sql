-- uses: overnight_moves
SELECT *, (target_return > 0)::INT AS target_direction FROM overnight_moves WHERE abs(target_return) > 0.001::DOUBLE
