-- Text of device2 before its first space.
SELECT uid, split, day, device2, split_part(device2, ' ', 1) AS brand FROM op_log
