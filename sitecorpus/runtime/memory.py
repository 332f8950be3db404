"""Limit native memory growth in long-running jobs."""

import logging
import time

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

TRIM_INTERVAL_SECONDS = 10

_next_trim = time.monotonic() + TRIM_INTERVAL_SECONDS


def trim_native_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to release freed native memory to the OS, at most once per `TRIM_INTERVAL_SECONDS`.

    Planning and compiling many stages leaves hundreds of megabytes of freed memory in the C heap, which counts against
    the container's memory limit. This emulates ``-XX:TrimNativeHeapInterval`` for sessions started without that flag.
    """
    global _next_trim
    if time.monotonic() < _next_trim:
        return
    _next_trim, jvm = time.monotonic() + TRIM_INTERVAL_SECONDS, spark._jvm
    try:
        management, arguments = jvm.javax.management, jvm.java.util.ArrayList()
        mbean_name = management.ObjectName("com.sun.management:type=DiagnosticCommand")
        for argument in (mbean_name, "systemTrimNativeHeap", None, None):
            arguments.add(argument)
        # The MBean server's implementation class is not exported, so Py4J must call the method through its interface.
        (invoke_method,) = (
            method
            for method in management.MBeanServer._java_lang_class.getMethods()
            if method.getName() == "invoke"
        )
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        logger.debug("%s", invoke_method.invoke(mbean_server, arguments.toArray()))
    except Py4JError:
        logger.debug("This JVM cannot trim its C heap", exc_info=True)
        _next_trim = float("inf")
